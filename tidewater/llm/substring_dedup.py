"""Removal of word passages that occur earlier in the corpus.

A *window* is a run of consecutive words of one document.  A word goes if a window that covers it
also starts earlier: in a document with a smaller id, or earlier in the same one.

1. Count-min prefilter.  Every window has an anchor, its smallest run of half as many words; equal
   windows have equal anchors, so the merged count of an anchor overestimates that of its window.
   Counting anchors takes a sixth of the counters that counting windows would.
2. Windows whose estimate is one are dropped; no repeated window is.  Copies within a batch are
   settled in place, and the rest are grouped exactly by a 128-bit hash of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.cutting import PLACE, cut_spans, placed, row_order
from tidewater.llm.repeats import estimated, later_copies, later_occurrence
from tidewater.llm.utf8 import Rolling, mix, text_chunks, whole_windows, window_anchors, word_bounds

WINDOWS = "place_id long, place_text long, start long, stop long, key1 long, key2 long"


def _word_windows(data, offsets, window):
    """Starts of the words' windows, each window's anchor, hashes of all anchors, and the words."""
    starts, ends, bounds = word_bounds(data, offsets)
    words = [Rolling(data, which).runs(starts, ends) for which in (0, 1)]
    gram = (window + 1) // 2
    grams = Rolling(words[0]).windows(gram)
    anchors = window_anchors(grams, window - gram + 1)
    valid = np.flatnonzero(whole_windows(bounds, window, len(anchors)))
    return valid, anchors[valid], grams, words, bounds


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      window: int = 20, broadcast_segments: int | None = None) -> DataFrame:
    """Spans of words (``place_id, place_text, start, stop``) that an earlier window also has.

    ``broadcast_segments`` is the largest sketch to broadcast (see ``repeats``); the result is the same.
    """
    rows = placed(documents, id_column, text_column)

    def anchor_hashes(batch):
        for first, data, offsets in text_chunks(batch.column("text")):
            _, anchors, grams, _, bounds = _word_windows(data, offsets, window)
            at = np.unique(anchors)
            yield np.searchsorted(bounds, at, side="right") - 1 + first, grams[at]

    rows, estimates = estimated(rows, anchor_hashes, broadcast_segments=broadcast_segments)

    def candidates(batches):
        for batch in batches:
            most = estimates(batch)
            found = [np.zeros((4, 0), np.int64)]
            for first, data, offsets in text_chunks(batch.column("text")):
                valid, anchors, grams, words, bounds = _word_windows(data, offsets, window)
                hit = np.unique(anchors)
                keep = np.zeros(len(grams) + 1, bool)
                keep[hit] = most(grams[hit]) > 1
                valid = valid[keep[anchors]]
                keys = [Rolling(words[which], which).runs(valid, valid + window).view(np.int64)
                        for which in (0, 1)]
                row = np.searchsorted(bounds, valid, side="right") - 1
                found.append(np.stack([row + first, valid - bounds[row], *keys]))
            row, start, key1, key2 = np.concatenate(found, axis=1)
            later = later_copies([key1, key2], (row_order(batch)[row] << 32) + start if len(row) else row)
            # Settled windows next to each other make one span.
            at = np.flatnonzero(later)
            new = np.ones(len(at), bool)
            new[1:] = (row[at[1:]] != row[at[:-1]]) | (start[at[1:]] != start[at[:-1]] + 1)
            head, tail = at[new], at[np.append(new[1:], True)[:len(at)]]
            rest = np.flatnonzero(~later)
            pick = np.concatenate([rest, head])
            stop = np.concatenate([start[rest], start[tail]]) + window
            settled = np.arange(len(pick)) >= len(rest)
            # Settled spans may go to any task, so copies of one passage don't meet.
            spread = mix((row[head] << 32).view(np.uint64) + start[head].view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).take(pa.array(row[pick])) for name in PLACE]
                + [pa.array(start[pick]), pa.array(stop), pa.array(np.concatenate([key1[rest], spread])),
                   pa.array(key2[pick], mask=settled)],
                ["place_id", "place_text", "start", "stop", "key1", "key2"])

    windows = rows.mapInArrow(candidates, WINDOWS)
    later = later_occurrence(["key1", "key2"], [*PLACE, "start"])
    # Windows without a second key were settled within their batch.
    return windows.withColumn("later", later).where(F.col("key2").isNull() | F.col("later")) \
        .select(*PLACE, "start", "stop")


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 20) -> DataFrame:
    """Add ``kept``: each text's words, joined by one space, without passages that occur earlier.

    Also added: ``n_units`` (words before), ``n_removed`` and ``n_spans``; columns of those names
    are replaced, all others pass through.  Words are runs of characters other than space and the
    controls 9 to 13.  A null or empty text has no words; one shorter than the window keeps all.
    A null id counts as smaller than all others.  Rows alike in id and text stand at one place and
    stay alike; where an id repeats with another text, the hash of the text orders them.
    """
    spans = repeated_passages(documents, id_column, text_column, window)
    return cut_spans(documents, spans, id_column, text_column, words=True)
