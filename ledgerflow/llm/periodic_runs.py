"""Runs of words that repeat with a period, and texts without the repeats.

A run is a stretch of words with period q, its smallest: words q apart are the same, at least twice
over, and no neighbouring word continues it.  Periods are searched by octaves, from P to below 2P.  For
each octave a text has boundaries at even distances, close enough that any run's matching words include
one.  The tile around a boundary reaches over the neighbouring boundaries, and is solved alone: two
Z-functions tell for every period how far words match to the right and to the left of the boundary.

A run longer than a tile appears as overlapping fragments in several.  They are shuffled by document and
period and joined there.

Most tiles hold no run.  Only those where the words beside the boundary recur within the octave, by
their hashes, are solved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import text_slices
from ledgerflow.operators.relational import written

RUNS = "array<struct<start: bigint, period: bigint, length: bigint>>"


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column as they stand, and the number of words before each text, then of all."""
    chunks = pc.ascii_split_whitespace(texts.fill_null(""))
    parts = chunks.flatten()
    filled = pc.greater(pc.binary_length(parts), 0)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(chunks).to_numpy())])
    return parts.filter(filled), np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[ends]


def z_function(items: list[int], size: int) -> list[int]:
    """For each of the first ``size`` places how many items from there on equal those from the start on."""
    n, found, left, right = len(items), [0] * size, 0, 0
    for i in range(1, size):
        same = 0
        if i < right:
            same = found[i - left]
            if same < right - i:
                found[i] = same
                continue
            same = right - i
        while i + same < n and items[same] == items[i + same]:
            same += 1
        found[i], left, right = same, i, i + same
    return found


def solve_tile(before: list[int], after: list[int], octave: int, least: int) -> list[tuple[int, int, int]]:
    """Matching words around the boundary between two lists, for every smallest period of the octave.

    Returns the period and how many places before and after the boundary match the word a period later.
    """
    size = min(2 * octave, len(after))
    right = np.array(z_function(after, size))
    # Reversed, the words before the boundary are compared with those that end a period later.
    back = before[::-1]
    shifted = z_function(back + after[:size][::-1] + back, len(back) + size)[len(back):]
    left = np.minimum(np.array([0, *shifted[:0:-1]]), len(before))
    periods = np.arange(size)
    open_ = np.flatnonzero(left + right >= periods)[1:]
    found = []
    while len(open_):
        # The smallest period left rules out those that match in no place beyond its own stretch.
        period = open_[0]
        if period >= octave and left[period] + right[period] >= max(least - period, period):
            found.append((int(period), int(left[period]), int(right[period])))
        beyond = (left[open_] > left[period]) | (open_ + right[open_] > period + right[period])
        open_ = open_[beyond]
    return found


def find_fragments(words: np.ndarray, firsts: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Text, start, end and period of matching stretches; word numbers count from the text's first.

    ``words`` are numbers of all texts' words, and text i has those from ``firsts[i]`` on.
    """
    counts = np.diff(firsts)
    texts = len(counts)
    # Different negative numbers stand before, between and after the texts, so that nothing matches over a border.
    line = np.insert(words.astype(np.int64), firsts, -1 - np.arange(texts + 1))
    starts = firsts[:-1] + np.arange(texts) + 1
    ends = starts + counts
    names, width, octave, found, periodic = line.astype(np.uint64), 1, 1, [], np.zeros((2, 0), np.int64)
    while 2 * octave <= counts.max(initial=0):
        # A run of period q has max(q, least - q) matching words or more, of which a boundary meets one.
        step = max(octave, -(-least // 2))
        half = (step + 1) // 2  # on one side of the boundary this many words match
        while 2 * width <= half:
            names = _joined(names, width)
            width *= 2
        halves = _joined(names, half - width) if half > width else names
        near = sliding_window_view(np.append(halves, np.zeros(2 * octave + step, np.uint64)), octave)
        at = np.arange(step, len(line), step)
        recurs = np.zeros(len(at), bool)
        for shift in (0, -half):
            recurs |= (near[octave + step + shift::step][:len(at)] == halves[step + shift::step][:len(at), None]).any(1)
        at = at[recurs]
        text = np.searchsorted(starts, at, side="right") - 1
        low, high = np.maximum(at - 2 * step, starts[text]), np.minimum(at + 2 * step + 2 * octave, ends[text])
        open_ = (high - at > octave) & ~_inside(low, high, periodic)
        fragments = []
        for boundary, first, last in np.column_stack([at, low, high])[open_].tolist():
            tile = line[first:last].tolist()
            for period, left, right in solve_tile(tile[:boundary - first], tile[boundary - first:], octave, least):
                fragments.append((boundary - left, boundary + right, period))
        if fragments:
            found.append(np.array(fragments).T)
            periodic = np.hstack([periodic, _stretches(*found[-1])])
        octave *= 2
    start, end, period = np.hstack(found) if found else np.zeros((3, 0), np.int64)
    text = np.searchsorted(starts, start, side="right") - 1
    return text, start - starts[text], end - starts[text], period


def _stretches(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Starts and ends of the words that fragments of one period cover without a gap."""
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (end.max() + 1))
    opens = np.flatnonzero(start + period * (end.max() + 1) > np.append(-1, reach[:-1]))
    return np.array([start[opens], np.maximum.reduceat(end, opens) + period[opens]])


def _inside(low: np.ndarray, high: np.ndarray, periodic: np.ndarray) -> np.ndarray:
    """Which tiles lie in a stretch of a smaller period; no other period begins there."""
    if not periodic.size:
        return np.zeros(len(low), bool)
    start, end = periodic[:, np.argsort(periodic[0])]
    return np.append(np.maximum.accumulate(end), 0)[np.searchsorted(start, low, side="right") - 1] >= high


def _joined(names: np.ndarray, width: int) -> np.ndarray:
    """Hashes of stretches that are ``width`` words longer, from two of the present length."""
    later = np.append(names[width:], np.zeros(min(width, len(names)), np.uint64))
    mixed = (names * np.uint64(0x9E3779B97F4A7C15)) ^ (later + np.uint64(0x7F4A7C15))
    mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(31))


def _with_fragments(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, firsts = words_of(part.column("text"))
            text, start, end, period = find_fragments(
                words.dictionary_encode().indices.to_numpy(), firsts, least)
            order = np.argsort(text, kind="stable")
            bounds = np.searchsorted(text[order], np.arange(part.num_rows + 1))
            fields = [pa.array(x[order]) for x in (start, end, period)]
            fragments = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                fields, ["start", "end", "period"]))
            yield pa.RecordBatch.from_arrays([*part.columns, fragments], [*part.schema.names, "fragments"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of every run after its first period, and join the rest by one space."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, firsts = words_of(part.column("text"))
            runs = part.column("runs")
            first = np.repeat(firsts[:-1], np.diff(runs.offsets.to_numpy()))
            start, period, length = (x.to_numpy() for x in runs.flatten().flatten())
            # Each run opens a dropped stretch and closes it again.
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first + start + period, 1)
            np.add.at(change, first + start + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            bounds = np.concatenate([[0], np.cumsum(kept)])[firsts]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.filter(pa.array(kept))), " ")
            yield pa.RecordBatch.from_arrays([part.column("own"), runs, texts], ["own", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, text_col: str = "text", least: int = 12) -> DataFrame:
    """Replace the text of each document by its ``runs`` and its ``collapsed`` text.

    ``runs`` lists every run of ``least`` or more words by its start (a word number from 0) and period, with its
    length.  ``collapsed`` is the text without the words of any run after its first period, joined by one space.
    Words are separated by ASCII white space and compared as they stand.  A null text counts as empty; columns of
    these two names are replaced.  Each row is a document of its own, whatever ids repeat.  There must be another
    column than the text.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "runs", "collapsed")])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), own.alias("own"),
                       F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["own"].dataType.simpleString()
    found = written(rows.mapInArrow(
        lambda batches: _with_fragments(batches, least),
        f"row bigint, own {kind}, text string, fragments array<struct<start: bigint, end: bigint, period: bigint>>"))

    # Fragments of one run touch or overlap; a word that doesn't match lies between two runs of a period.
    before = Window.partitionBy("row", "period").orderBy("start", "end")
    opens = F.coalesce(F.col("start") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    stretches = (found.select("row", F.inline("fragments")).withColumn("opens", opens.cast("int"))
                 .withColumn("number", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("row", "period", "number").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    run = F.struct("start", "period", (F.col("end") - F.col("start") + F.col("period")).alias("length"))
    runs = stretches.groupBy("row").agg(F.array_sort(F.collect_list(run)).alias("runs"))
    repeated = found.where("size(fragments) > 0").join(runs, "row").select("own", "text", "runs")
    plain = found.where("size(fragments) = 0").select("own", "text", F.array().cast(RUNS).alias("runs"))
    collapsed = plain.unionByName(repeated).mapInArrow(_collapse, f"own {kind}, runs {RUNS}, collapsed string")
    return collapsed.select("own.*", "runs", "collapsed")
