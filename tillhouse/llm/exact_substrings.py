"""Remove substrings of a minimum length that also occur in an earlier document, by suffix sorting.

The suffix array is partitioned by minimizer. The *anchor* of a byte window is the hash of its
minimizer, so identical windows have the same anchor, and each anchor's suffixes can be sorted
independently.

1. Shuffle only the anchors, to find those shared by multiple documents. Only windows with a shared
   anchor can be duplicates.
2. Shuffle the text segments around shared anchors and sort their suffixes. In each run of
   identical windows, all but those of the earliest document are duplicates.
3. Hot anchors are salted across many buckets in both steps. Their earliest windows in each bucket
   are sorted a second time, partitioned by a hash of the whole window.

Hashes only determine partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, octet_length, size

from tillhouse.llm import arrays as A
from tillhouse.llm import expressions as E
from tillhouse.llm.buckets import (
    OUTCOMES,
    PACKED,
    BusyKeys,
    bucket_count,
    for_each_bucket,
    make_outcomes_batch,
    pack,
    pack_texts,
    make_records,
)
from tillhouse.llm.documents import (
    KEY,
    left_join_results,
    digest,
    keyed_texts,
    pin_and_clean_shuffles,
    with_shuffle_hint,
)
from tillhouse.llm.hashing import Runs, gram_hashes, minimizer_runs, mix
from tillhouse.llm.suffix_sort import sort_suffixes
from tillhouse.workers import prepare_workers

_ANCHOR_OCCURRENCE = np.dtype([("mark", "i4"), ("doc_id", "i8")])
_DUPLICATE_SPAN = np.dtype(
    [("doc_id", "i8"), ("variant", "i8"), ("start", "i4"), ("end", "i4")]
)

_SEGMENTS_PER_SORT = 4_000


def remove_repeated_bytes(documents: DataFrame, length: int = 50) -> DataFrame:
    """Add `removed_bytes` (see `find_duplicate_spans`) and the remaining text as `kept`.

    `kept` is binary because a duplicate span may end mid-character. Null text is treated as empty.
    Other columns pass through unless they have one of these two names. Duplicate rows get the same
    result. Texts are never truncated, and empty input gives an empty result.
    """
    return (
        left_join_results(documents, find_duplicate_spans(documents, length))
        .withColumn("removed_bytes", E.or_empty_array("removed_bytes"))
        .withColumn("kept", E.remove_byte_spans(col("text"), col("removed_bytes")))
    )


def find_duplicate_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """Return the key and maximal duplicate spans (`removed_bytes`) of each document that has any.

    A byte is removed if it lies in a window of `length` bytes that also occurs in a document with a
    smaller `doc_id`. Duplication within a document, or between rows with the same id, therefore
    doesn't count. Rows with a null id can't be ordered and are ignored.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = (
        keyed_texts(documents)
        .dropna(subset="doc_id")
        .filter(octet_length("text") >= length)
    )
    stats = _compute_document_stats(texts)
    windows = _Windows(length)
    hot_keys = BusyKeys.of(
        texts, lambda batch: windows.runs(*A.flatten_bytes(batch["text"])).anchors
    )

    total_bytes = stats.agg(F.sum(col("bytes") * col("rows"))).first()[0] or 0
    estimated_anchors = 2 * total_bytes / windows.per_stretch
    shared = _find_shared_anchors(
        texts,
        windows,
        hot_keys,
        bucket_count(spark, estimated_anchors, _ANCHOR_OCCURRENCE),
    )
    # Every suffix of an exact duplicate would tie with the original's, so sort only the originals.
    candidates = pin_and_clean_shuffles(
        stats.filter(~col("is_copy")).join(shared, "doc_id").select(*KEY, "marks")
    )
    full_span = array(E.span(lit(0), col("bytes"))).alias("removed_bytes")

    n_segments = candidates.agg(F.sum(size("marks"))).first()[0] or 0
    n_buckets = bucket_count(spark, n_segments, windows.layout)
    duplicates = _find_duplicates_by_suffix_sort(
        texts.join(with_shuffle_hint(candidates), list(KEY)),
        windows,
        hot_keys,
        n_buckets,
    )
    return pin_and_clean_shuffles(
        duplicates.unionByName(stats.filter("is_copy").select(*KEY, full_span))
    )


@dataclass(frozen=True)
class _Windows:
    """Assigns anchors to windows of `length` bytes and packs them into segments for shuffling."""

    length: int

    @property
    def gram(self) -> int:
        return 8 * min(max(self.length // 16, 1), 4)

    @property
    def per_stretch(self) -> int:
        return self.length - self.gram + 1

    @property
    def width(self) -> int:
        return self.per_stretch + self.length - 1

    @property
    def layout(self) -> np.dtype:
        """The dtype of a text segment: `count` windows sharing an anchor, beginning at `start`."""
        location = [
            ("doc_id", "i8"),
            ("variant", "i8"),
            ("start", "i4"),
            ("count", "i4"),
        ]
        return np.dtype([("anchor", "i8"), *location, ("text", "u1", self.width)])

    def runs(self, data: np.ndarray, bounds: np.ndarray) -> Runs:
        """Return the maximal runs of windows sharing an anchor, with `anchors` holding hashes.

        The bytes are hashed in overlapping chunks to limit memory use on very long texts.
        """

        def scan_chunk(start: int) -> Runs:
            chunk = data[start : start + A.SLICE_BYTES + self.length - 1]
            hashes = gram_hashes(A.sliding_uint64(chunk).copy(), self.gram // 8, step=8)
            chunk_bounds = (bounds - start).clip(0, len(chunk))
            runs = minimizer_runs(hashes, chunk_bounds, self.gram, self.length)
            anchors = mix(hashes[runs.anchors]).view(np.int64)
            return Runs(runs.rows, start + runs.firsts, runs.counts, anchors)

        runs = Runs(
            *map(
                np.concatenate,
                zip(*map(scan_chunk, range(0, len(data), A.SLICE_BYTES))),
            )
        )
        run_starts = A.run_bounds(runs.rows, runs.anchors)[:-1]
        counts = np.add.reduceat(runs.counts, run_starts)
        return Runs(
            runs.rows[run_starts],
            runs.firsts[run_starts],
            counts,
            runs.anchors[run_starts],
        )

    def marked_stretches(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the segments of each `text` whose anchors are in the batch's `marks`."""
        data, bounds = A.flatten_bytes(batch["text"])
        runs = self.runs(data, bounds)
        is_shared = A.isin_sorted(
            runs.anchors.astype(np.int32), np.sort(batch["marks"].flatten())
        )
        n_segments = is_shared * -(-runs.counts // self.per_stretch)
        run = A.parent_indices(n_segments)
        offsets = A.concat_ranges(0, n_segments) * self.per_stretch
        rows = runs.rows[run]
        starts = runs.firsts[run] + offsets
        counts = np.minimum(runs.counts[run] - offsets, self.per_stretch)
        return make_records(
            self.layout,
            anchor=runs.anchors[run],
            **{name: batch[name].to_numpy()[rows] for name in KEY},
            start=starts - bounds[rows],
            count=counts,
            text=self._excerpts(data, starts, counts),
        )

    def singled_out(self, segments: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return each selected window as its own segment, anchored by a hash of all its bytes."""
        text, counts = segments["text"], segments["count"]
        segment_idx = A.parent_indices(counts)[mask]
        offset = A.concat_ranges(0, counts)[mask]
        result = segments.take(segment_idx)
        result["start"] += offset
        result["count"] = 1
        starts = segment_idx * self.width + offset
        result["text"] = self._excerpts(text.ravel(), starts, result["count"])
        result["anchor"] = mix(
            np.einsum("ij,j->i", result["text"], mix(np.arange(self.width)))
        )
        return result

    def _excerpts(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Extract the bytes of `counts` windows per start, zero-padded as zeros compress well."""
        rows = sliding_window_view(np.pad(data, (0, self.width)), self.width)[starts]
        lengths = (counts + self.length - 1).astype(np.int32)
        return rows * (np.arange(self.width, dtype=np.int32) < lengths[:, None])


def _compute_document_stats(texts: DataFrame) -> DataFrame:
    """Compute `bytes`, `rows` and `is_copy` (exact duplicate of an earlier document) per key."""
    digests = pin_and_clean_shuffles(
        texts.groupBy(
            *KEY, digest().alias("digest"), octet_length("text").alias("bytes")
        ).agg(count("*").alias("rows"))
    )
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    flagged = originals.withColumn("is_copy", lit(False))
    return digests.join(flagged, ["digest", "doc_id"], "left").fillna({"is_copy": True})


def _find_shared_anchors(
    texts: DataFrame, windows: _Windows, hot_keys: BusyKeys, n_buckets: int
) -> DataFrame:
    """Return, per `doc_id`, the low 32 bits (`marks`) of anchors shared with another document.

    The result may include false positives, but never misses a shared anchor.
    """
    hot_marks = np.sort(hot_keys.keys.astype(np.int32))

    def extract_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        runs = windows.runs(*A.flatten_bytes(batch["text"]))
        doc_ids = batch["doc_id"].to_numpy()[runs.rows]
        occurrences = make_records(
            _ANCHOR_OCCURRENCE, mark=runs.anchors, doc_id=doc_ids
        )
        return occurrences, hot_keys.salted(runs.anchors, doc_ids)

    def filter_shared(occurrences: np.ndarray) -> pa.RecordBatch:
        occurrences = A.sort_records(occurrences, "mark")
        bounds = A.run_bounds(occurrences["mark"])
        starts = bounds[:-1]
        doc_ids = occurrences["doc_id"]
        is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
            doc_ids, starts
        )
        is_shared |= A.isin_sorted(occurrences["mark"][starts], hot_marks)
        shared = occurrences[np.repeat(is_shared, np.diff(bounds))]
        return pack(shared, shared["doc_id"], n_buckets)

    def group_by_doc(shared: np.ndarray) -> pa.RecordBatch:
        shared = A.sort_records(shared, "doc_id")
        bounds = A.run_bounds(shared["doc_id"])
        marks = A.lists(shared["mark"].copy(), bounds)
        return pa.record_batch(
            {"doc_id": shared["doc_id"][bounds[:-1]], "marks": marks}
        )

    shared = for_each_bucket(
        pack_texts(texts, extract_anchors, n_buckets),
        _ANCHOR_OCCURRENCE,
        filter_shared,
        PACKED,
    )
    return for_each_bucket(
        shared, _ANCHOR_OCCURRENCE, group_by_doc, "doc_id bigint, marks array<int>"
    )


def _find_duplicates_by_suffix_sort(
    candidates: DataFrame, windows: _Windows, hot_keys: BusyKeys, n_buckets: int
) -> DataFrame:
    """Return the key and `removed_bytes` of `candidates` sharing a window with an earlier one."""

    def extract_segments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        segments = windows.marked_stretches(batch)
        return segments, hot_keys.salted(segments["anchor"], segments["doc_id"])

    def run_first_pass(segments: np.ndarray) -> pa.RecordBatch:
        duplicates, pending = [], []
        for chunk, is_duplicate in _flag_duplicate_windows(segments, windows.length):
            is_hot = np.repeat(
                A.isin_sorted(chunk["anchor"], hot_keys.keys), chunk["count"]
            )
            duplicates.append(
                _make_duplicate_records(chunk, is_duplicate, windows.length)
            )
            pending.append(windows.singled_out(chunk, is_hot & ~is_duplicate))
        duplicates = np.concatenate(duplicates)
        pending = np.concatenate(pending)
        return make_outcomes_batch(
            pack(duplicates, duplicates["doc_id"], n_buckets),
            pack(pending, pending["anchor"], n_buckets),
        )

    def run_second_pass(segments: np.ndarray) -> pa.RecordBatch:
        flagged = _flag_duplicate_windows(segments, windows.length)
        duplicates = np.concatenate(
            [_make_duplicate_records(*chunk, windows.length) for chunk in flagged]
        )
        return pack(duplicates, duplicates["doc_id"], n_buckets)

    segments = pack_texts(candidates, extract_segments, n_buckets)
    dtype = windows.layout
    first_pass = pin_and_clean_shuffles(
        for_each_bucket(segments, dtype, run_first_pass, OUTCOMES)
    )
    second_pass = for_each_bucket(
        first_pass.filter("not decided"), dtype, run_second_pass, PACKED
    )
    duplicates = first_pass.filter("decided").drop("decided").unionByName(second_pass)
    schema = f"doc_id bigint, variant bigint, removed_bytes {E.SPANS}"
    return for_each_bucket(duplicates, _DUPLICATE_SPAN, _merge_per_document, schema)


def _flag_duplicate_windows(
    segments: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of segments, grouped by anchor, each with a per-window duplicate mask."""
    segments = A.sort_records(segments, "anchor")
    anchor_bounds = A.run_bounds(segments["anchor"])
    for anchor_slice in A.iter_row_slices(anchor_bounds, _SEGMENTS_PER_SORT):
        chunk = segments[
            anchor_bounds[anchor_slice.start] : anchor_bounds[anchor_slice.stop]
        ]
        text, counts = chunk["text"], chunk["count"]
        suffixes = A.concat_ranges(np.arange(0, text.size, text.shape[1]), counts)
        group_bounds = A.bounds_from_sizes(counts)[A.run_bounds(chunk["anchor"])]
        order, tie_bounds = sort_suffixes(text.ravel(), suffixes, group_bounds, length)
        doc_ids = np.repeat(chunk["doc_id"], counts)[order]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, tie_bounds[:-1]), np.diff(tie_bounds)
        )
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = doc_ids > min_doc_ids
        yield chunk, is_duplicate


def _make_duplicate_records(
    segments: np.ndarray, is_duplicate: np.ndarray, length: int
) -> np.ndarray:
    """Build a byte span record for each run of consecutive duplicate windows."""
    segment_idx = A.parent_indices(segments["count"])[is_duplicate]
    starts = A.concat_ranges(segments["start"], segments["count"])[is_duplicate]
    bounds = A.run_bounds(segment_idx, starts - np.arange(len(starts)))
    key = {name: segments[name][segment_idx[bounds[:-1]]] for name in KEY}
    return make_records(
        _DUPLICATE_SPAN,
        **key,
        start=starts[bounds[:-1]],
        end=starts[bounds[1:] - 1] + length,
    )


def _merge_per_document(repeats: np.ndarray) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent duplicate spans.

    Runs of windows never nest, so sorting by start also sorts by end.
    """
    repeats = A.sort_records(repeats, *KEY, "start")
    is_new_document = A.run_start_mask(*(repeats[name] for name in KEY))
    bounds = A.bounds_from_mask(
        is_new_document | (repeats["start"] > np.roll(repeats["end"], 1))
    )
    firsts = repeats.take(bounds[:-1])
    lasts = repeats.take(bounds[1:] - 1)
    merged = pa.StructArray.from_arrays(
        [firsts["start"], lasts["end"]], ["start", "end"]
    )
    key = {name: repeats[name][is_new_document] for name in KEY}
    removed_spans = A.lists(merged, A.bounds_from_mask(is_new_document[bounds[:-1]]))
    return pa.record_batch({**key, "removed_bytes": removed_spans})
