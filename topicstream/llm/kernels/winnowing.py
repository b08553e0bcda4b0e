"""Winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003) with their context words."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from topicstream.llm.kernels.columns import Batches, list_column
from topicstream.llm.kernels.words import (
    NON_ALPHANUMERIC,
    Anchors,
    TokenizedTexts,
    select_anchors,
    split_words,
    iter_text_chunks,
)
from topicstream.operators.kernels.arrays import concat_ranges

# ``words`` begins at ``start`` and spans all ``length``-word windows that selected the fingerprint.
FINGERPRINTS_TYPE = "array<struct<fingerprint: bigint, length: bigint, start: bigint, words: array<bigint>>>"


def winnow_items(batches: Batches, window: int, gram: int) -> Batches:
    """Fingerprint benchmark items, treating an item shorter than ``window`` as a single window."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"], NON_ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)
        anchors_by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            anchors = select_anchors(words, length, min(gram, length))
            anchors_by_length[length] = _filter_anchors(
                anchors, lengths[anchors.text] == length
            )
        yield _with_fingerprints(chunk, words, anchors_by_length)


def winnow_documents(
    batches: Batches, lengths: Sequence[int], gram: int, sieve: Broadcast
) -> Batches:
    """Fingerprint documents for all window ``lengths``, prefiltering with the ``sieve`` bitmap."""
    bitmap = sieve.value
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"], NON_ALPHANUMERIC)
        anchors_by_length = {}
        for length in lengths:
            anchors = select_anchors(words, length, min(gram, length))
            hashes = anchors.fingerprint.view(np.int64)
            anchors_by_length[length] = _filter_anchors(
                anchors, bitmap[(hashes >> 6) % len(bitmap)] >> (hashes & 63) & 1
            )
        yield _with_fingerprints(chunk, words, anchors_by_length)


def _filter_anchors(anchors: Anchors, mask: np.ndarray) -> Anchors:
    rows = np.flatnonzero(mask)
    return Anchors(*(values[rows].view(np.int64) for values in anchors))


def _with_fingerprints(
    chunk: pa.RecordBatch, words: TokenizedTexts, anchors_by_length: dict[int, Anchors]
) -> pa.RecordBatch:
    """Build one row per text containing its fingerprints for all window lengths."""
    columns = np.hstack(
        [
            np.empty((len(Anchors._fields), 0), dtype=np.int64),
            *anchors_by_length.values(),
        ]
    )
    counts = [len(anchors.text) for anchors in anchors_by_length.values()]
    lengths = np.repeat(np.array(list(anchors_by_length), dtype=np.int64), counts)
    order = np.argsort(Anchors(*columns).text, kind="stable")
    anchors = Anchors(*columns[:, order])
    lengths = lengths[order]
    context_lengths = anchors.window_count + lengths - 1
    context_hashes = words.hashes[concat_ranges(anchors.first_window, context_lengths)]
    fields = {
        "fingerprint": anchors.fingerprint,
        "length": lengths,
        "start": anchors.first_window - words.offsets[anchors.text],
        "words": list_column(context_hashes.view(np.int64), context_lengths),
    }
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.record_batch(
        {
            "id": chunk["id"],
            "n_words": words.counts,
            "fingerprints": list_column(
                entries, np.bincount(anchors.text, minlength=len(chunk))
            ),
        }
    )
