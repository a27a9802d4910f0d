"""Strict validation boundaries and the lenient per-batch quality reports."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from scholarlake.functions.dates import parse_landing_timestamp
from scholarlake.operators import quality, validation

LANDING = ("record_seq bigint, batch_id string, arxiv_id string, title string, abstract string, "
           "authors array<string>, categories array<string>, primary_category string, published_date string, "
           "updated_date string, pdf_url string, raw_json string, ingested_at string, comment string")


def rec(seq, batch="B", **changes):
    # A made-up landing record; tests change one field at a time.
    row = {"record_seq": seq, "batch_id": batch, "arxiv_id": f"2401.{seq:05d}v1", "title": "A title",
           "abstract": "An abstract text", "authors": ["Ann"], "categories": ["cs.LG"],
           "primary_category": "cs.LG", "published_date": "2024-01-02T03:04:05Z",
           "updated_date": "2024-01-02", "pdf_url": "https://example.org/pdf/x", "raw_json": "{}",
           "ingested_at": "2024-06-01T00:00:00.123456+00:00", "comment": None}
    row.update(changes)
    return row


def landing(spark, rows):
    cols = [c.split()[0] for c in LANDING.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], LANDING)


def reasons(spark, **changes):
    out = validation.validation_rejects(landing(spark, [rec(1, **changes)])).collect()
    return out[0]["reasons"] if out else []


def test_clean_record_is_valid_and_typed(spark):
    out = validation.validate_papers(landing(spark, [rec(1)])).first()
    assert out["published_date"].year == 2024 and out["updated_date"].day == 2
    assert out["ingested_at"].microsecond == 123456


@pytest.mark.parametrize("field,value,expected", [
    ("title", None, ["missing:title"]),
    ("title", "\t \n", ["blank:title"]),
    ("abstract", "　", ["blank:abstract"]),
    ("arxiv_id", "\x1c\x1f", ["blank:arxiv_id"]),
    ("authors", [], ["empty_list:authors"]),
    ("authors", [None], ["null_element:authors"]),
    ("categories", None, ["missing:categories"]),
    ("pdf_url", "ftp://example.org/x", ["bad_url"]),
    ("pdf_url", "example.org/pdf/x", ["bad_url"]),
    ("pdf_url", None, ["missing:pdf_url"]),
    ("published_date", "31/12/2023", ["bad_date:published_date"]),
    ("published_date", "2024-02-30", ["bad_date:published_date"]),
    ("updated_date", "n/a", ["bad_date:updated_date"]),
])
def test_single_defects(spark, field, value, expected):
    assert reasons(spark, **{field: value}) == expected


@pytest.mark.parametrize("field,value", [
    ("authors", [""]), ("raw_json", "N/A"), ("published_date", "2024"), ("published_date", "1700000000"),
    ("published_date", "2024-01-02 03:04:05"), ("updated_date", "2024-01-02T03:04:05+02:00"),
])
def test_accepted_oddities(spark, field, value):
    assert reasons(spark, **{field: value}) == []


@pytest.mark.parametrize("text,utc", [
    ("2024-01-02T03", "2024-01-02 03:00:00"), ("20240102T030405Z", "2024-01-02 03:04:05"),
    ("2024-01-02T03:04:05,25+01", "2024-01-02 02:04:05.25"), ("20240102T0304-0530", "2024-01-02 08:34:00"),
    ("1700000000000", "+55840-11-08 22:13:20"), ("2024-01-02", "2024-01-02 00:00:00"),
    ("2024-01-02\n", None), ("2024-0102", None), ("2024-02-30", None), ("99999999999999", None), ("9" * 30, None),
])
def test_date_forms(spark, text, utc):
    parsed = parse_landing_timestamp(F.lit(text)).cast("string").alias("t")
    assert spark.range(1).select(parsed).first().t == utc


def test_digits_are_unix_seconds(spark):
    out = validation.validate_papers(landing(spark, [rec(1, published_date="2024")])).first()
    assert out["published_date"].year == 1970


def test_url_and_text_normalised(spark):
    row = validation.validate_papers(landing(spark, [rec(1, pdf_url="HTTPS://A.ORG:443",
                                                          arxiv_id=" 2401.00001v1 ")])).first()
    assert row["pdf_url"] == "https://a.org/"
    assert row["arxiv_id"] == "2401.00001v1"
    other = validation.validate_papers(landing(spark, [rec(1, pdf_url="http://Host.org:8080?q=1")])).first()
    assert other["pdf_url"] == "http://host.org:8080/?q=1"


def test_several_defects_sorted(spark):
    assert reasons(spark, title=None, pdf_url="x", authors=[]) == ["bad_url", "empty_list:authors", "missing:title"]


def test_valid_plus_rejected_is_everything(spark):
    rows = [rec(i, title=None if i % 3 == 0 else "t") for i in range(30)]
    df = landing(spark, rows)
    valid = validation.validate_papers(df).select("record_seq")
    rejected = validation.validation_rejects(df).select("record_seq")
    assert valid.count() + rejected.count() == 30
    assert valid.intersect(rejected).count() == 0


def test_strict_mode_fails_the_job(spark):
    with pytest.raises(Exception, match="invalid paper record"):
        validation.validate_papers(landing(spark, [rec(1, title=None)]), on_invalid="raise").collect()


def test_length_profile(spark):
    rows = [rec(1, arxiv_id="1234"), rec(2, title="abcd"), rec(3, abstract="short"), rec(4)]
    assert [r["record_seq"] for r in validation.validate_lengths(landing(spark, rows)).collect()] == [4]


def batch_of(spark, total, valid, batch="B", start=0):
    return [rec(start + i, batch, title="t" if i < valid else None) for i in range(total)]


@pytest.mark.parametrize("valid,level", [(95, "GOOD"), (70, "CRITICAL"), (90, "WARNING"), (96, "GOOD"),
                                         (80, "WARNING")])
def test_rate_and_level(spark, valid, level):
    m = quality.quality_metrics(landing(spark, batch_of(spark, 100, valid))).first()
    assert m["validation_rate"] == float(valid)
    assert m["quality_level"] == level


def test_lenient_first_failure_wins(spark):
    df = landing(spark, [rec(1, arxiv_id=None, title=None), rec(2, title=" ", abstract=None),
                         rec(3, authors=[]), rec(4, authors=None), rec(5, authors=[None, ""], pdf_url=None)])
    got = {r["record_seq"]: (r["error"], r["kind"], r["field"]) for r in quality.quality_verdicts(df).collect()}
    assert got[1] == ("Missing required field: arxiv_id", "null_fields", "arxiv_id")
    assert got[2] == ("Empty field: title", "null_fields", "title")
    assert got[3] == ("Authors must be non-empty list", "invalid_fields", "authors")
    assert got[4] == ("Missing required field: authors", "null_fields", "authors")
    assert got[5] == (None, None, None)


def test_duplicates_and_alerts(spark):
    rows = batch_of(spark, 100, 96, batch="clean")
    rows += batch_of(spark, 100, 70, batch="bad", start=1000)
    dup = [rec(2000 + i, "dups", arxiv_id="same") for i in range(7)]
    five = [rec(3000 + i, "five", arxiv_id="same") for i in range(6)]
    nulls = [rec(4000, "nulls", arxiv_id=None), rec(4001, "nulls", arxiv_id=None)]
    df = landing(spark, rows + dup + five + nulls)
    d = {r["batch_id"]: (r["duplicate_records"], r["sample_ids"]) for r in quality.duplicate_records(df).collect()}
    assert d["dups"] == (6, ["same"] * 5)
    assert d["five"][0] == 5
    assert d["nulls"] == (1, [None])
    assert d["clean"] == (0, [])
    alerts = {r["batch_id"]: (r["severity"], r["alert_message"])
              for r in quality.quality_alerts(quality.quality_metrics(df)).collect()}
    assert alerts["bad"] == ("CRITICAL", "Validation rate 70.00% below critical threshold 80%")
    assert alerts["dups"] == ("WARNING", "Found 6 duplicates (threshold: 5)")
    assert "clean" not in alerts and "five" not in alerts


def test_summary_samples_first_ten_errors(spark):
    df = landing(spark, batch_of(spark, 30, 5))
    row = quality.quality_summary(df).first()
    assert row["total_errors"] == 25
    assert [s["record_seq"] for s in row["sample_errors"]] == list(range(5, 15))


def test_dropout_boundary(spark):
    rows = batch_of(spark, 100, 85, batch="exact") + batch_of(spark, 100, 84, batch="over", start=500)
    got = {r["batch_id"]: (r["dropout_rate"], r["high_dropout"])
           for r in validation.validation_dropout(landing(spark, rows)).collect()}
    assert got["exact"] == (15.0, False)
    assert got["over"] == (16.0, True)


def test_quality_score_penalties(spark):
    rows = [rec(i, "s") for i in range(10)] + [rec(10, "s", arxiv_id="2401.00001v1"),
                                               rec(11, "s", pdf_url="ftp://x")]
    row = quality.quality_score(landing(spark, rows)).first()
    assert (row["total"], row["valid"], row["duplicate_records"], row["schema_violations"]) == (12, 11, 1, 1)
    assert row["quality_score"] == pytest.approx(max(0.0, 11 / 12 * 100 - 5 - 10) / 100)
    assert row["is_healthy"] is False
