WITH checked AS (
    SELECT *, list_sort(list_distinct(list_filter([CASE WHEN arxiv_id IS NULL THEN 'missing:arxiv_id' END,
        CASE WHEN arxiv_id IS NOT NULL AND (length(regexp_replace(arxiv_id, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) THEN 'blank:arxiv_id' END,
        CASE WHEN title IS NULL THEN 'missing:title' END,
        CASE WHEN title IS NOT NULL AND (length(regexp_replace(title, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) THEN 'blank:title' END,
        CASE WHEN abstract IS NULL THEN 'missing:abstract' END,
        CASE WHEN abstract IS NOT NULL AND (length(regexp_replace(abstract, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) THEN 'blank:abstract' END,
        CASE WHEN authors IS NULL THEN 'missing:authors' END,
        CASE WHEN authors IS NOT NULL AND len(authors) = 0 THEN 'empty_list:authors' END,
        CASE WHEN authors IS NOT NULL AND list_count(authors) < len(authors) THEN 'null_element:authors' END,
        CASE WHEN categories IS NULL THEN 'missing:categories' END,
        CASE WHEN categories IS NOT NULL AND len(categories) = 0 THEN 'empty_list:categories' END,
        CASE WHEN categories IS NOT NULL AND list_count(categories) < len(categories) THEN 'null_element:categories' END,
        CASE WHEN primary_category IS NULL THEN 'missing:primary_category' END,
        CASE WHEN primary_category IS NOT NULL AND (length(regexp_replace(primary_category, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) THEN 'blank:primary_category' END,
        CASE WHEN published_date IS NULL THEN 'missing:published_date' END,
        CASE WHEN published_date IS NOT NULL AND (CASE WHEN regexp_full_match(published_date, '\d{1,12}') THEN to_timestamp(CAST(published_date AS BIGINT)) WHEN regexp_matches(published_date, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') AND regexp_matches(published_date, '[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(published_date AS TIMESTAMPTZ) WHEN regexp_matches(published_date, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN TRY_CAST(published_date AS TIMESTAMP) AT TIME ZONE 'UTC' END) IS NULL THEN 'bad_date:published_date' END,
        CASE WHEN updated_date IS NULL THEN 'missing:updated_date' END,
        CASE WHEN updated_date IS NOT NULL AND (CASE WHEN regexp_full_match(updated_date, '\d{1,12}') THEN to_timestamp(CAST(updated_date AS BIGINT)) WHEN regexp_matches(updated_date, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') AND regexp_matches(updated_date, '[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(updated_date AS TIMESTAMPTZ) WHEN regexp_matches(updated_date, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN TRY_CAST(updated_date AS TIMESTAMP) AT TIME ZONE 'UTC' END) IS NULL THEN 'bad_date:updated_date' END,
        CASE WHEN pdf_url IS NULL THEN 'missing:pdf_url' END,
        CASE WHEN pdf_url IS NOT NULL AND (CASE WHEN regexp_matches(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$') THEN lower(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 1)) || '://' || lower(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 2)) || CASE WHEN regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 3) = '' OR (lower(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 1)) = 'http' AND TRY_CAST(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 3) AS INTEGER) = 80) OR (lower(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 1)) = 'https' AND TRY_CAST(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 3) AS INTEGER) = 443) THEN '' ELSE ':' || regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 3) END || CASE WHEN starts_with(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 4), '/') THEN regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 4) ELSE '/' || regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 4) END END) IS NULL THEN 'bad_url' END,
        CASE WHEN raw_json IS NULL THEN 'missing:raw_json' END,
        CASE WHEN ingested_at IS NULL THEN 'missing:ingested_at' END,
        CASE WHEN ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '\d{1,12}') THEN to_timestamp(CAST(ingested_at AS BIGINT)) WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') AND regexp_matches(ingested_at, '[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(ingested_at AS TIMESTAMPTZ) WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN TRY_CAST(ingested_at AS TIMESTAMP) AT TIME ZONE 'UTC' END) IS NULL THEN 'bad_date:ingested_at' END], lambda x: x IS NOT NULL))) AS reasons
    FROM harvested_papers
), valid AS (
    SELECT record_seq, batch_id, regexp_replace(arxiv_id, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS arxiv_id, regexp_replace(title, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title,
           regexp_replace(abstract, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS abstract, authors, categories, regexp_replace(primary_category, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS primary_category,
           CASE WHEN regexp_full_match(published_date, '\d{1,12}') THEN to_timestamp(CAST(published_date AS BIGINT)) WHEN regexp_matches(published_date, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') AND regexp_matches(published_date, '[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(published_date AS TIMESTAMPTZ) WHEN regexp_matches(published_date, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN TRY_CAST(published_date AS TIMESTAMP) AT TIME ZONE 'UTC' END AS published_date, CASE WHEN regexp_full_match(updated_date, '\d{1,12}') THEN to_timestamp(CAST(updated_date AS BIGINT)) WHEN regexp_matches(updated_date, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') AND regexp_matches(updated_date, '[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(updated_date AS TIMESTAMPTZ) WHEN regexp_matches(updated_date, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN TRY_CAST(updated_date AS TIMESTAMP) AT TIME ZONE 'UTC' END AS updated_date,
           CASE WHEN regexp_matches(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$') THEN lower(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 1)) || '://' || lower(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 2)) || CASE WHEN regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 3) = '' OR (lower(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 1)) = 'http' AND TRY_CAST(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 3) AS INTEGER) = 80) OR (lower(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 1)) = 'https' AND TRY_CAST(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 3) AS INTEGER) = 443) THEN '' ELSE ':' || regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 3) END || CASE WHEN starts_with(regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 4), '/') THEN regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 4) ELSE '/' || regexp_extract(pdf_url, '^(?i)(https?)://([^/?#:@\s]+)(?::(\d{1,5}))?([/?#][^\s]*)?$', 4) END END AS pdf_url, raw_json, CASE WHEN regexp_full_match(ingested_at, '\d{1,12}') THEN to_timestamp(CAST(ingested_at AS BIGINT)) WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') AND regexp_matches(ingested_at, '[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(ingested_at AS TIMESTAMPTZ) WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN TRY_CAST(ingested_at AS TIMESTAMP) AT TIME ZONE 'UTC' END AS ingested_at
    FROM checked WHERE len(reasons) = 0
),
accepted AS (
    SELECT *, CAST(try_strptime(regexp_extract(batch_id, '^BATCH-(\d{8})-', 1), '%Y%m%d') AS DATE) AS ingestion_date
    FROM valid),
newest AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY batch_id, arxiv_id ORDER BY record_seq DESC) = 1),
upserted AS (
    SELECT batch_id, ingestion_date, arxiv_id, title, abstract, authors, categories, primary_category, published_date, updated_date, pdf_url, raw_json, ingested_at FROM papers_raw p
    WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.batch_id = p.batch_id AND n.arxiv_id = p.arxiv_id)
    UNION ALL SELECT batch_id, ingestion_date, arxiv_id, title, abstract, authors, categories, primary_category, published_date, updated_date, pdf_url, raw_json, ingested_at FROM newest)
SELECT * FROM upserted ORDER BY batch_id, arxiv_id
