"""Documents rewritten so that a model learns to fill in a missing middle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.llm import scan

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FAN = 16


class TokenList:
    """An indexable skip list over the tokens of one text.

    The lowest lane links token to token.  Each lane above skips ``FAN`` links
    of the one below.  A link carries two widths: the tokens and the code
    points that it passes.
    """

    def __init__(self, characters: np.ndarray):
        """``characters`` holds the code points of each token."""
        self.lanes = [(np.ones_like(characters), characters)]
        while len(self.lanes[-1][0]) > FAN:
            first = np.arange(0, len(self.lanes[-1][0]), FAN)
            self.lanes.append(tuple(np.add.reduceat(width, first) for width in self.lanes[-1]))

    def characters_before(self, rank: int) -> int:
        """Code points of the first ``rank`` tokens.  The search goes along a
        lane while its links stay within ``rank``, then one lane down."""
        link = passed = 0
        for tokens, characters in reversed(self.lanes):
            link *= FAN
            while link < len(tokens) and tokens[link] <= rank:
                rank -= int(tokens[link])
                passed += int(characters[link])
                link += 1
        return passed


def _cuts(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of every text, and the code points before either cut.

    A token is a word with the white space before it, or white space at the
    end of the text."""
    data, bounds = scan.text_bytes(piece.column("text"))
    _, ends, words = scan.split_words(data, bounds)
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    counts, first, second = np.diff(words), np.zeros(piece.num_rows, np.int64), np.zeros(piece.num_rows, np.int64)
    last_end = np.where(counts > 0, np.r_[ends, 0][words[1:] - 1], bounds[:-1])
    trailing = last_end < bounds[1:]
    n = counts + trailing
    draws = [piece.column(name).to_numpy() % (n + 1) for name in ("_draw1", "_draw2")]
    for i in np.flatnonzero(piece.column("_cut").to_numpy(zero_copy_only=False)):
        at = ends[words[i]:words[i + 1]]
        at = np.r_[bounds[i], at, bounds[i + 1]] if trailing[i] else np.r_[bounds[i], at]
        tokens = TokenList(np.diff(characters[at]))
        first[i], second[i] = sorted(tokens.characters_before(int(draw[i])) for draw in draws)
    return n, first, second


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 42, percent: int = 50,
                   suffix_first_percent: int = 80) -> DataFrame:
    """Cut texts at two tokens and move the middle to the end.

    About ``percent`` of the documents are rewritten, chosen, like the cuts,
    by a hash of ``seed`` and the document's key, so that reruns agree.  Of
    these, ``suffix_first_percent`` become suffix, prefix, middle (form spm),
    the others prefix, suffix, middle (psm), each part behind its marker.  The
    rest stay as they are (plain), and so do empty texts and texts that hold
    a marker themselves; a null text is empty.  Documents without a key share
    one draw.

    Returns the columns of ``docs`` with n (tokens), form, prefix_chars,
    middle_chars (code points, null if plain) and output.  Columns of these
    names are replaced.  ``restored`` gives the text back.
    """
    added = ("n", "form", "prefix_chars", "middle_chars", "output")
    docs = docs.drop(*added, "_cut", "_draw1", "_draw2")
    columns = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = docs.withColumns({"form": form, "_draw1": draw[0], "_draw2": draw[1]}).withColumn("_cut", F.col("form") != "plain")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in scan.pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([*piece.columns, *map(pa.array, _cuts(piece))],
                                             [*piece.schema.names, "n", "_first", "_second"])

    schema = T.StructType([*rows.schema.fields, *(T.StructField(c, T.LongType()) for c in ("n", "_first", "_second"))])
    cut = rows.mapInArrow(run, schema)
    first, second = F.col("_first").cast("int"), F.col("_second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    output = (F.when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(text))
    return cut.select(*columns, "text", "n", "form", F.when(F.col("_cut"), F.col("_first")).alias("prefix_chars"),
                      F.when(F.col("_cut"), F.col("_second") - F.col("_first")).alias("middle_chars"), output.alias("output"))


def restored(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(output))
