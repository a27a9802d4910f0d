"""Collocations: phrases whose words occur together far more often than apart.

Pieces of text between punctuation form a weighted de Bruijn graph per
language. Its nodes are phrases of ``MAX_WORDS - 1`` words and its edges the
phrases of ``MAX_WORDS`` words that lead from one node to the next.

1. Every word starts one gram: an edge, or what the end of its piece leaves of
   it. Tasks combine equal grams before they are shuffled, by node.
2. Every occurrence of a shorter phrase either flows on along an edge or stops
   at the end of a piece. Its count is therefore the flow out of its node plus
   the grams that end there.
3. Frequent edges are compacted: nodes with one way in and one way out
   disappear inside paths. Edges are read off the paths again for scoring.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.llm.common import ASCII_LOWER, utf8
from scholarlake.session import checkpoint

#: Words of the longest phrase, that is of an edge.
MAX_WORDS = 3
#: Lower case for A-Z, one mark for all that ends a piece, one blank.
STOP = b"."
PIECES = ASCII_LOWER.translate(bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)))
#: Words a task combines before it hands their grams on; bounds its memory.
HELD_WORDS = 2_000_000


def combine(words: np.ndarray, names: list[bytes]) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Distinct grams of one language as node, next word (null at the end of a piece) and count.

    ``words`` numbers the words in text order; word 0 is the end of a piece.
    """
    vocabulary = pa.array(names, pa.binary()).cast(pa.string())
    order = np.argsort(np.array(names, object))
    rank = np.empty(len(names), np.int64)
    rank[order] = np.arange(len(names))
    # Ranks in byte order keep equal beginnings together, which compresses well.
    stop, ranked = rank[0], np.concatenate((rank[words], np.full(2, rank[0])))
    first, second, third = ranked[:-2], ranked[1:-1], ranked[2:]
    third = np.where(second == stop, stop, third)
    starts = first != stop
    pairs, pair = np.unique(first[starts] * len(names) + second[starts], return_inverse=True)
    grams, n = np.unique(pair * len(names) + third[starts], return_counts=True)
    pair, third = pairs[grams // len(names)], grams % len(names)
    first, second = pair // len(names), pair % len(names)

    def word(ranks: np.ndarray) -> pa.Array:
        return vocabulary.take(pa.array(order[ranks], mask=ranks == stop))
    return pc.binary_join_element_wise(word(first), word(second), " ", null_handling="skip"), word(third), n


def grams(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, node, next, n): grams of all pieces, combined within tasks; an empty node counts all words."""
    gram = pa.schema([("lang", pa.string()), ("node", pa.string()), ("next", pa.string()), ("n", pa.int64())])

    def run(batches):
        held, size = {}, 0

        def flush():
            for lang, (numbers, parts) in held.items():
                words = np.concatenate(parts)
                yield pa.RecordBatch.from_pylist([{"lang": lang, "node": "", "next": None, "n": int(np.count_nonzero(words))}],
                                                 schema=gram)
                node, after, n = combine(words, list(numbers))
                for a in range(0, len(n), 100_000):
                    part = slice(a, a + 100_000)
                    langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(n[part]), np.int32)))
                    yield pa.RecordBatch.from_arrays([langs, node[part], after[part], pa.array(n[part])], schema=gram)

        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang not in held:
                    numbers = defaultdict()
                    numbers.default_factory = numbers.__len__
                    numbers[STOP]
                    held[lang] = numbers, []
                numbers, parts = held[lang]
                words = (utf8(text).translate(PIECES).replace(STOP, b" . ") + b" .").split(b" ")
                ids = np.fromiter(map(numbers.__getitem__, filter(None, words)), np.int32)
                parts.append(ids)
                size += len(ids)
            if size >= HELD_WORDS:
                yield from flush()
                held, size = {}, 0
        yield from flush()

    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    return rows.mapInArrow(run, "lang string, node string, next string, n long")


def words_of(phrase: str, first: int, n: Column | int) -> Column:
    """``n`` words of a phrase from word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def length_of(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def flows(found: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, n): phrases that occur ``min_count`` times, and the empty phrase with all words of a language.

    Grams are shuffled once, by language and node. Where a node ends up, both
    its edges and its flow are complete, so rare ones go before anything else
    is shuffled.
    """
    dealt = found.repartition("lang", "node")
    # Both branches use every column of the shuffle, so Spark runs it once.
    edges = dealt.groupBy("lang", "node", "next").agg(F.sum("n").alias("n"), F.count("next").alias("flows_on"))
    longest = edges.filter((F.col("n") >= min_count) & (F.col("flows_on") > 0))
    flow, ended = F.sum(F.when(F.col("next").isNotNull(), F.col("n"))), F.sum(F.when(F.col("next").isNull(), F.col("n")))
    nodes = dealt.groupBy("lang", "node").agg((F.coalesce(flow, F.lit(0)) + F.coalesce(ended, F.lit(0))).alias("n"))
    # The first words of a node, all of them where a piece ended early; whole nodes only when frequent.
    begins = [F.substring_index("node", " ", k) for k in range(1, MAX_WORDS - 1)]
    more = [F.when(longer != shorter, longer) for shorter, longer in zip(begins, begins[1:])]
    whole = F.when((F.col("n") >= min_count) & (F.col("node") != begins[-1]), F.col("node"))
    shorter = (nodes.select("lang", F.explode(F.array(begins[0], *more, whole)).alias("phrase"), "n")
               .filter(F.col("phrase").isNotNull()).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
               .filter((F.col("n") >= min_count) | (F.col("phrase") == "")))
    return longest.select("lang", F.concat_ws(" ", "node", "next").alias("phrase"), "n").unionByName(shorter)


def compact_paths(edges: DataFrame) -> DataFrame:
    """(lang, words, weights): every edge in exactly one path, whose inner nodes have one way in and one way out.

    Edges look for the start of their path by pointer jumping, so the rounds
    grow with the logarithm of the longest path. Edges of a ring without a
    start are paths of their own.
    """
    spark = edges.sparkSession
    ends = edges.select("lang", "phrase", words_of("phrase", 1, MAX_WORDS - 1).alias("tail"),
                        words_of("phrase", 2, MAX_WORDS - 1).alias("head"))
    out = ends.groupBy("lang", F.col("tail").alias("node")).count().filter("count = 1").drop("count")
    into = (ends.groupBy("lang", F.col("head").alias("node")).agg(F.min("phrase").alias("before"), F.count("*").alias("n"))
            .filter("n = 1").join(out, ["lang", "node"]).select("lang", F.col("node").alias("tail"), "before"))
    links = (ends.join(into, ["lang", "tail"], "left")
             .select("lang", "phrase", F.coalesce("before", "phrase").alias("start"),
                     F.col("before").isNotNull().cast("long").alias("steps"), F.col("before").isNull().alias("found")))
    links, left = checkpoint(links, spark, "phrase-paths"), None
    while (still := links.filter("NOT found").count()) and still != left:
        ahead = links.select("lang", F.col("phrase").alias("start"), F.col("start").alias("further"),
                             F.col("steps").alias("more"), F.col("found").alias("there"))
        links, left = checkpoint(links.join(ahead, ["lang", "start"]).select(
            "lang", "phrase", F.col("further").alias("start"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("there").alias("found")), spark, "phrase-paths"), still
    links = links.select("lang", "phrase", F.when(F.col("found"), F.col("start")).otherwise(F.col("phrase")).alias("start"),
                         F.when(F.col("found"), F.col("steps")).otherwise(0).alias("steps"))
    on_path = F.array_sort(F.collect_list(F.struct("steps", F.substring_index("phrase", " ", -1).alias("word"), "n")))
    return (links.join(edges, ["lang", "phrase"]).groupBy("lang", "start").agg(on_path.alias("path"))
            .select("lang", F.concat(F.slice(F.split("start", " "), 1, MAX_WORDS - 1), F.col("path.word")).alias("words"),
                    F.col("path.n").alias("weights")))


def path_edges(paths: DataFrame) -> DataFrame:
    """(lang, phrase, n) of every edge on the paths."""
    at = paths.select("lang", "words", F.posexplode("weights").alias("at", "n"))
    return at.select("lang", F.array_join(F.slice("words", F.col("at") + 1, MAX_WORDS), " ").alias("phrase"), "n")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10,
                 absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Phrases have 2 to ``MAX_WORDS`` words and occur ``a >= min_count`` times.
    Cut in two, they score ``a * a / (l * r)`` in millionths, rounded down, with
    ``l`` and ``r`` the counts of both parts; the cut with the lowest score
    counts, the first of equal ones. ``n`` is the number of words of the
    language. A phrase is left out when a longer one with it inside occurs at
    least ``absorbed`` percent as often. Equal scores rank by ``a``, then by
    phrase.

    Upper-case A-Z counts as lower case, a null language as ``und`` and a null
    or empty text as no words. Repeated rows count again. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    counts = checkpoint(flows(grams(docs, text_col, lang_col), min_count), spark, "phrase-counts")
    paths = checkpoint(compact_paths(counts.filter(length_of("phrase") == MAX_WORDS)), spark, "phrase-paths")
    shorter = counts.filter(length_of("phrase") < MAX_WORDS)
    phrases = shorter.filter(length_of("phrase") > 1).unionByName(path_edges(paths))

    # One word more on either side is enough: a longer phrase occurs no more often than what it holds.
    size = length_of("phrase")
    longer = (phrases.filter(size > 2).select("lang", F.explode(F.array(words_of("phrase", 1, size - 1), words_of("phrase", 2, size - 1)))
                                              .alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    free = (phrases.withColumnRenamed("n", "a").join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed)))

    cuts = free.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": words_of("phrase", 1, F.col("cut")), "right": F.substr("phrase", F.length(words_of("phrase", 1, F.col("cut"))) + 2)})
    parts = (cuts.join(shorter.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
             .join(shorter.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    exact = {c: f"cast({c} AS decimal(15,0))" for c in "alr"}
    score = F.expr(f"(1000000 * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    lowest = (parts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    totals = counts.filter("phrase = ''").select("lang", "n")
    return (lowest.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score"))
