"""Fill-in-the-middle training texts: cut a text in three and let its middle come last."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.frames import map_batches, table, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
SEED = 7
CHANGED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50

SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class CharacterIndex:
    """Converts between byte and code-point positions of UTF-8 bytes.

    Only characters of several bytes are recorded: where each starts and how many
    bytes before its end go beyond one a character.  Between two of them both
    positions grow alike, so a conversion is one binary search and one difference.
    """

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        self.excess = np.cumsum(np.concatenate([[0], 1 + (lead >= 0xE0) + (lead >= 0xF0)]))
        self.characters = self.starts - self.excess[:-1]

    def to_characters(self, at: np.ndarray) -> np.ndarray:
        """The number of code points before each byte position (the start of a character)."""
        return at - self.excess[np.searchsorted(self.starts, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        """The number of bytes before each code-point position."""
        return at + self.excess[np.searchsorted(self.characters, at)]


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def cut_batch(data: np.ndarray, bounds: np.ndarray, first: np.ndarray, second: np.ndarray, lines: bool) -> Iterable[np.ndarray]:
    """Units of each text, the byte positions of its two cuts, and the code points
    in its prefix and its middle.  ``bounds`` are the texts' byte positions in ``data``."""
    index, (starts, ends) = CharacterIndex(data), (bounds[:-1], bounds[1:])
    if lines:
        breaks = np.flatnonzero(data == ord("\n")) + 1
        before, closed = np.searchsorted(breaks, starts, "right"), np.searchsorted(breaks, ends, "right")
        open_end = (ends > starts) & (data[np.maximum(ends, 1) - 1] != ord("\n")) if len(data) else ends > starts
        n = closed - before + open_end
    else:
        before, n = index.to_characters(starts), index.to_characters(ends) - index.to_characters(starts)
    cuts = []
    for units in np.sort([first % (n + 1), second % (n + 1)], axis=0):
        if lines:
            inside = np.append(breaks, 0)[np.minimum(before + units - 1, len(breaks))]
            cuts.append(np.where(units == 0, starts, np.where(units == n, ends, inside)))
        else:
            cuts.append(index.to_bytes(before + units))
    at = [index.to_characters(position) for position in (starts, *cuts)]
    return n, *cuts, at[1] - at[0], at[2] - at[1]


def fill_in_middle(
    docs: DataFrame,
    lines: bool = True,
    changed_percent: int = CHANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Cut each whole text at two places and reorder its parts for training.

    Cuts fall between lines (a line ends with its line break), or between any two
    code points if ``lines`` is false.  They and the form are drawn from ``doc_id``
    and ``seed``, so they don't depend on how rows are partitioned.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` (code points) and ``output``: for ``psm`` the marked prefix,
    suffix and middle, for ``spm`` the marked suffix, prefix and middle.  Form
    ``plain`` keeps the text as it is and has no part lengths: for empty texts,
    those that hold a mark, and those beyond ``changed_percent``.

    A null text counts as empty and a null ``doc_id`` as an id of its own.  Repeated
    rows give repeated results, an empty table gives no rows, other columns are ignored.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        bounds = np.cumsum([0, *map(len, texts)])
        first, second = (batch[name].to_numpy() for name in ("h1", "h2"))
        n, *rest = cut_batch(np.frombuffer(b"".join(texts), np.uint8), bounds, first, second, lines)
        rows = []
        marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
        cuts = [(position - bounds[:-1]).tolist() for position in rest[:2]]
        for text, form, a, b, *sizes in zip(texts, batch["form"].to_pylist(), *cuts, *(r.tolist() for r in rest[2:]), strict=True):
            if form == "plain" or not text or any(mark in text for mark in marks):
                rows.append(("plain", None, None, text))
                continue
            prefix, suffix, middle = (mark + part for mark, part in zip(marks, (text[:a], text[b:], text[a:b]), strict=True))
            rows.append((form, *sizes, (prefix + suffix if form == "psm" else suffix + prefix) + middle))
        types = (pa.string(), pa.int64(), pa.int64(), pa.binary())
        form, prefix, middle, output = (pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True))
        columns = [batch["doc_id"], pa.array(n, pa.int64()), form, prefix, middle, output.cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    h1, h2, h3, h4 = draws(F.col("doc_id"), seed)
    form = F.when(h3 % 100 >= changed_percent, "plain").when(h4 % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"), h1.alias("h1"), h2.alias("h2"), form.alias("form"))
    return map_batches(rows, cut, SCHEMA)


def restored(form: Column, output: Column) -> Column:
    """The original text, from a row's ``form`` and ``output``."""
    parts = F.split(output, MARKS, -1)  # what stands before the first mark is empty
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle texts, with digests of the output and of
    the text restored from it."""
    return fill_in_middle(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")).cast("binary"), 256).alias("restored_sha256"),
    )
