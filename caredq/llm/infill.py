"""Reorder documents so that a model learns to fill in a missing middle.

A document is cut at two random places into prefix, middle and suffix, and the middle moves
to the end: ``<P>prefix<S>suffix<M>middle``, or with the suffix first.  Some documents stay
plain.  All choices follow from the document's id, so a repeated run makes the same ones.

Cuts fall between characters, words or lines.  Every byte of a batch of texts is put into a
class: inside a character, or the first of a character, a word or a line.  Ranks over these
classes, taken from a wavelet matrix, add up to the number of units before any byte, and
bisection on that number finds the byte of a cut.

A null or empty text, or one that holds a marker already, stays plain.  A null id counts as
empty text.  Repeated rows are treated alike, and all other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caredq.llm.texts import NON_SPACE, data_of, pieces
from caredq.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
#: Of a hundred documents, how many are reordered, and of a hundred of those, how many begin with the suffix.
REORDERED, SUFFIX_FIRST = 90, 20

#: Classes of bytes, and the classes that begin a unit.  The first character of a line begins a word too.
INSIDE, CHARACTER, WORD, LINE = range(4)
UNITS = {"character": (CHARACTER, WORD, LINE), "word": (WORD, LINE), "line": (LINE,)}

FORM = "struct<n:bigint,form:string,prefix:bigint,middle:bigint,output:string>"
_ARROW = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix", pa.int64()), ("middle", pa.int64()),
                    ("output", pa.string())])


def draws(doc_id: Column | str, seed: int = 1) -> Column:
    """Four random numbers below 2**32 that depend on the id and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that lie one after another."""
    kinds = np.where((data & 0xC0) == 0x80, INSIDE, CHARACTER).astype(np.uint8)
    word = NON_SPACE[data]
    word[1:] &= ~NON_SPACE[data[:-1]]
    kinds[word] = WORD
    line = np.flatnonzero(data[:-1] == 10) + 1
    kinds[line] = LINE
    first = offsets[:-1][np.diff(offsets) > 0]
    kinds[first] = LINE
    return kinds


def _reorder(column: pa.Array, random: np.ndarray, unit: str, reordered: int, suffix_first: int) -> pa.Array:
    data, offsets = data_of(column)
    starts, ends = offsets[:-1], offsets[1:]
    matrix = WaveletMatrix(byte_classes(data, offsets), 2)
    kinds = UNITS[unit]
    n = matrix.count(kinds, ends) - matrix.count(kinds, starts)
    cuts = np.sort(random[:, :2] % (n + 1)[:, None], axis=1)
    one, two = (matrix.cut(kinds, starts, ends, cuts[:, k]) for k in (0, 1))
    texts, forms = [], []
    for row, (a, b, c, d) in enumerate(np.stack((starts, one, two, ends), axis=1).tolist()):
        text = data[a:d].tobytes()
        plain = not text or random[row, 2] % 100 >= reordered or any(m.encode() in text for m in MARKERS)
        if plain:
            forms.append("plain")
            texts.append(text)
            continue
        prefix, middle, suffix = text[: b - a], text[b - a: c - a], text[c - a:]
        if random[row, 3] % 100 < suffix_first:
            forms.append("spm")
            texts.append(b"<S>%b<P>%b<M>%b" % (suffix, prefix, middle))
        else:
            forms.append("psm")
            texts.append(b"<P>%b<S>%b<M>%b" % (prefix, suffix, middle))
    plain = np.array([f == "plain" for f in forms], bool)
    return pa.StructArray.from_arrays([
        pa.array(n), pa.array(forms, pa.string()), pa.array(cuts[:, 0], mask=plain),
        pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(texts, pa.binary()).cast(pa.string())], fields=list(_ARROW))


def reorder(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", unit: str = "character",
            reordered: int = REORDERED, suffix_first: int = SUFFIX_FIRST, seed: int = 1, into: str = "infill") -> DataFrame:
    """``docs`` with the column ``into`` (replaced if it exists).

    It holds the number of units ``n``; the ``form``, ``psm``, ``spm`` or ``plain``; the units of
    the ``prefix`` and of the ``middle``, null if plain; and the ``output`` to train on.  ``unit``
    is ``character``, ``word`` or ``line``; a word takes the white space after it along.
    """
    docs = docs.drop(into)
    plain = docs.schema
    own = "_draws" + "_" * max(map(len, docs.columns))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            random = batch.column(own).flatten().to_numpy().reshape(-1, 4)
            found = _reorder(batch.column(text), random, unit, reordered, suffix_first)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*plain.names, into])

    kind = T.StructType.fromDDL(f"x {FORM}")[0].dataType
    return docs.withColumn(own, draws(doc_id, seed)).mapInArrow(cut, T.StructType([*plain.fields, T.StructField(into, kind)]))


def restored(found: Column | str = "infill") -> Column:
    """The text that a document had before it was reordered."""
    found = F.col(found) if isinstance(found, str) else found
    part = F.split(found["output"], "<[PSM]>")
    suffix_first = found["form"] == "spm"
    return F.when(found["form"] == "plain", found["output"]).otherwise(F.concat(
        F.when(suffix_first, part[2]).otherwise(part[1]), part[3], F.when(suffix_first, part[1]).otherwise(part[2])))
