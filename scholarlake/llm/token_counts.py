"""Token counts of texts without token ids.

Texts are cut at spaces, where the tokenizer splits anyway. Each distinct
pre-token is tokenised once and only its number of pieces is kept. Every text
becomes a table of its pre-tokens and their frequencies, which is joined to
the piece counts; the text's count is the sum of frequency times pieces. Both
sides of the join meet inside the task that read the text, so nothing is
shuffled.
"""

import os
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession

from scholarlake.llm.common import text_function

#: Distinct pre-tokens remembered by one task.
CACHE_SIZE = 600_000


class PieceCounts:
    """Pieces per pre-token, each counted once."""

    def __init__(self, path: str):
        # Spark runs one task per core; the library's own threads would compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.pieces = {"": 0}

    def learn(self, words: set[str]) -> None:
        new = list(words - self.pieces.keys())
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.pieces.update(zip(new, map(len, encoded)))

    def count(self, texts: list) -> np.ndarray:
        """Tokens per text; null is an empty text."""
        if len(self.pieces) > CACHE_SIZE:
            self.pieces = {"": 0}
        frequencies = [Counter(t.split(" ")) if t else {} for t in texts]
        self.learn(set().union(*frequencies))
        pieces = self.pieces
        return np.array([sum([n * pieces[word] for word, n in words.items()]) for words in frequencies], np.int64)


def count_tokens(text: Column, spark: SparkSession, tokenizer_path: str) -> Column:
    """Tokens of a whole text under a tokenizer file that splits at white space.

    Special strings inside a text count as the library treats them by default;
    none are added. Null and empty texts have no tokens.
    """
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rsplit("/", 1)[-1]

    def start():
        counts = PieceCounts(SparkFiles.get(name))
        return lambda texts: pd.Series(counts.count(texts))
    return text_function("long", start)(text)
