"""An inverted index shard with exact BM25 top-k retrieval using block-max WAND.

WAND fully scores a document only if an upper bound on its score reaches the k-th best score so
far. Block-max WAND (Ding and Suel, 2011) tightens the bound with each term's maximum per block of
documents. Here the check is vectorized instead of using a cursor per list. Short posting lists,
which have nothing to skip, are accumulated exhaustively. Long lists, which hold most of a query's
postings, contribute their block maxima and are probed only for documents that pass the check.

Which lists are long depends on a text's language and topic, so documents are clustered by
vocabulary into sections, each with its own long lists. If a section can contribute little to a
query, one section-level bound replaces the per-block bounds. The layout affects only performance,
never the results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.workers import Batches, to_binary_array, slice_by_size

SCORE_DECIMALS = 6

# Full-document queries sum many maxima, so only small blocks keep the bounds tight. A block
# has the largest of these sizes that keeps it within a multiple of the mean document length.
_BLOCK_SIZES = (16, 8, 4, 3, 2, 1)
_BLOCK_LENGTH = 1.25

_SECTIONS = 8
_MIN_SECTION_DOCUMENTS = 128
_SECTION_TERMS = 256
_SECTION_SAMPLE_SIZE = 2_048
_KMEANS_ITERATIONS = 8
# Use a section-level bound if the long lists contribute at most this fraction of the minimum score.
_COARSE_FRACTION = 0.7
# Accumulating one posting takes about as long as accumulating this many block maxima.
_POSTING_COST = 120

# Memory limits for long lists. Any further list is accumulated exhaustively, like a short one.
_MAX_LONG_LISTS = 8_192
_MAX_LONG_LISTS_PER_SECTION = 1_024
_MAX_BLOCK_MAXIMA = 2**24

_BOUNDS_PER_BATCH = 2**22
_POSTINGS_PER_BATCH = 2**18
_TERMS_PER_BATCH = 2**19
_QUERIES_PER_BATCH = 256
_INITIAL_CANDIDATES_PER_HIT = 4
_CANDIDATES_PER_BATCH = 256
_ROUNDING_FACTOR = 1 + float(np.finfo(np.float32).eps)
_NO_HITS = np.zeros(0, np.intp), np.zeros(0)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation `k1` and length normalization `b`."""

    k1: float = 1.2
    b: float = 0.75


def build_inverted_index(
    doc_ids: pa.Array, terms: pa.ListArray
) -> tuple[pa.Table, pa.Table]:
    """Build a shard's documents (`doc_id`, `length`) and postings (`term`, `documents`, `counts`).

    Documents are numbered by length, so scores within a block are similar and its maxima are tight.
    """
    lengths = terms.value_lengths().to_numpy()
    length_order = np.argsort(lengths, kind="stable")
    encoded = terms.flatten().dictionary_encode()
    pairs = encoded.indices.to_numpy().astype(np.int64) << 32
    pairs |= np.repeat(np.argsort(length_order).astype(np.int32), lengths)
    pairs, counts = np.unique(pairs, return_counts=True)
    offsets = np.searchsorted(
        pairs, np.arange(len(encoded.dictionary) + 1) << 32
    ).astype(np.int32)
    postings = {
        "term": encoded.dictionary,
        "frequency": np.diff(offsets).astype(np.int64),
        "documents": pa.ListArray.from_arrays(offsets, pairs.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }
    return pa.table({"doc_id": doc_ids, "length": lengths}).take(
        length_order
    ), pa.table(postings)


def merge(shards: Iterable[tuple[pa.Table, Batches]]) -> tuple[pa.Table, pa.Table]:
    """Merge the documents and postings of one or more shards into a single shard."""
    documents, terms, chunks, num_docs = [], [], [], 0
    for shard_docs, batches in shards:
        for postings in batches:
            doc_idx = _flatten(postings["documents"]) + num_docs
            counts = _flatten(postings["counts"])
            chunks.append(
                (
                    postings["frequency"].to_numpy(),
                    _downcast(doc_idx),
                    _downcast(counts),
                )
            )
            terms.append(postings["term"].cast(pa.string()))
        documents.append(shard_docs)
        num_docs += len(shard_docs)
    # The hash table is large, and NumPy can reuse its memory only if it comes from the system pool.
    all_terms = pa.chunked_array(terms, pa.string()).combine_chunks()
    encoded = pc.dictionary_encode(all_terms, memory_pool=pa.system_memory_pool())
    codes = np.split(encoded.indices.to_numpy(), np.cumsum(list(map(len, terms))))
    sizes = np.zeros(len(encoded.dictionary), np.int64)
    shifts = []
    for chunk_codes, (chunk_sizes, _, _) in zip(codes, chunks):
        shifts.append(sizes[chunk_codes] - np.cumsum(chunk_sizes) + chunk_sizes)
        sizes[chunk_codes] += chunk_sizes
    offsets = np.append(0, np.cumsum(sizes))
    doc_idx = np.empty(offsets[-1], np.min_scalar_type(num_docs))
    counts = np.empty(
        offsets[-1],
        np.result_type(
            np.uint8, *{chunk_counts.dtype for _, _, chunk_counts in chunks}
        ),
    )
    for chunk_codes, shift, (chunk_sizes, chunk_doc_idx, chunk_counts) in zip(
        codes, shifts, chunks
    ):
        target_idx = np.repeat(offsets[chunk_codes] + shift, chunk_sizes)
        target_idx += np.arange(len(target_idx))
        doc_idx[target_idx], counts[target_idx] = chunk_doc_idx, chunk_counts
    postings = {
        "term": encoded.dictionary,
        "frequency": sizes,
        "documents": pa.LargeListArray.from_arrays(offsets, doc_idx),
        "counts": pa.LargeListArray.from_arrays(offsets, counts),
    }
    return pa.concat_tables(documents), pa.table(postings)


class _PackedLists:
    """Lists of records, each packed into one byte string, the fastest way to gather many lists."""

    def __init__(self, num_lists: int, record: np.dtype):
        self.sizes = np.zeros(num_lists, np.int32)
        self._record = record
        self._bytes = np.full(num_lists, b"", object)

    def put(
        self, list_ids: np.ndarray | slice, sizes: np.ndarray, *fields: np.ndarray
    ) -> None:
        records = np.rec.fromarrays(fields, self._record)
        packed = to_binary_array(records, np.append(0, np.cumsum(sizes)))
        self.sizes[list_ids], self._bytes[list_ids] = sizes, packed.to_numpy(
            zero_copy_only=False
        )

    def take(self, list_ids: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            b"".join(self._bytes.take(list_ids).tolist()), self._record
        )


class _Section(NamedTuple):
    """A range of documents with its long posting lists and their per-block maxima.

    `runs` holds a (block size, block count) pair for each consecutive run of documents. Blocks are
    interleaved: in a run of n blocks, every n-th document is in the same block.
    """

    documents: slice
    lists: np.ndarray
    runs: list[tuple[int, int]]
    maxima: np.ndarray


class Shard:
    """An in-memory shard, scored with the corpus-wide mean document length.

    `evaluated` counts fully scored candidates; `added` counts exhaustively accumulated postings.
    """

    def __init__(
        self, documents: pa.Table, postings: pa.Table, mean_length: float, bm25: Bm25
    ):
        self.evaluated = self.added = 0
        self._terms = postings["term"].combine_chunks()
        sizes = postings["frequency"].to_numpy()
        offsets = np.append(0, np.cumsum(sizes))
        doc_idx, counts = _flatten(postings["documents"]), _flatten(postings["counts"])
        frequent_terms = np.argsort(-sizes, kind="stable")[:_MAX_LONG_LISTS]
        lengths = documents["length"].to_numpy()
        order, long_list_ids, self._sections = _plan_layout(
            [doc_idx[offsets[term] : offsets[term + 1]] for term in frequent_terms],
            lengths / mean_length,
        )
        doc_idx, lengths = _downcast(np.argsort(order))[doc_idx], lengths[order]
        self.doc_ids = documents["doc_id"].combine_chunks().take(order)
        self._id_rank = np.argsort(pc.sort_indices(self.doc_ids).to_numpy())
        self._k1 = bm25.k1
        self._damping = bm25.k1 * (1 - bm25.b + bm25.b * lengths / mean_length)
        self._weights = np.zeros(len(sizes))
        self._is_asked = np.zeros(len(sizes), bool)
        self._long_terms = frequent_terms[long_list_ids]
        self._long_list = np.full(len(sizes), -1, np.int16)
        self._long_list[self._long_terms] = np.arange(len(long_list_ids))

        # Also keep a forward index, so that a document's postings take a single lookup.
        entry_dtype = np.dtype([("term", np.int32), ("count", counts.dtype)])
        self._by_document = _PackedLists(len(documents), entry_dtype)
        is_short = np.ones(len(doc_idx), bool)
        for batch in slice_by_size(lengths, _TERMS_PER_BATCH):
            positions = np.flatnonzero(
                (doc_idx >= batch.start) & (doc_idx < batch.stop)
            )
            doc_order = np.argsort(doc_idx[positions], kind="stable")
            positions, terms = (
                positions[doc_order],
                offsets[1:].searchsorted(positions, side="right")[doc_order],
            )
            is_short[positions] = self._hold(
                batch, doc_idx[positions].astype(np.intp), terms, counts[positions]
            )
        self._section_maxima = np.zeros(
            (len(long_list_ids), len(self._sections)), np.float32
        )
        for maxima, section in zip(self._section_maxima.T, self._sections):
            maxima[section.lists] = section.maxima.max(axis=0, initial=0)

        posting_fields = [
            ("gain", np.float32),
            ("number", doc_idx.dtype),
            ("count", counts.dtype),
        ]
        self._short = _PackedLists(len(sizes), np.dtype(posting_fields, align=True))
        for batch in slice_by_size(sizes, _POSTINGS_PER_BATCH):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            positions = batch_offsets[0] + np.flatnonzero(
                is_short[batch_offsets[0] : batch_offsets[-1]]
            )
            short_sizes = np.diff(np.searchsorted(positions, batch_offsets))
            self._short.put(
                batch,
                short_sizes,
                np.zeros(len(positions)),
                doc_idx[positions],
                counts[positions],
            )

    def search(
        self, terms: pa.ListArray, weights: pa.ListArray, min_scores: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and scores of each query's top k documents, breaking ties by doc_id.

        A query is a list of distinct terms, plain or dictionary-encoded, with their positive
        corpus-wide weights, which are the same in all queries. Its minimum score is one that k
        documents elsewhere have reached, or 0; documents scoring lower may be pruned.
        """
        queries = self._look_up(terms, weights)
        min_scores = np.asarray(min_scores, np.float64)
        long_lists = [
            list_ids[list_ids >= 0] for list_ids in map(self._long_list.take, queries)
        ]
        coarse_bounds = np.zeros((len(queries), len(self._sections)), np.float32)
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            coarse_bounds[batch] = (
                self._long_weights(long_lists[batch]) @ self._section_maxima
            )
        use_blocks = coarse_bounds > _COARSE_FRACTION * min_scores[:, None]

        # Batch queries that need block bounds for the same sections, to read those maxima once.
        order = np.lexsort(use_blocks.T[np.argsort(use_blocks.sum(axis=0))])
        batch_size = min(
            _QUERIES_PER_BATCH, _BOUNDS_PER_BATCH // (len(self.doc_ids) + 1) + 1
        )
        bounds = np.empty((batch_size, len(self.doc_ids)), np.float32)
        hits = [_NO_HITS] * len(queries)
        for start in range(0, len(queries), batch_size):
            batch = order[start : start + batch_size]
            long_weights = self._long_weights([long_lists[i] for i in batch])
            self._bound_long_lists(
                long_weights,
                coarse_bounds[batch],
                use_blocks[batch],
                bounds[: len(batch)],
            )
            max_bounds = [
                self._add_short_lists(queries[i], row) for i, row in zip(batch, bounds)
            ]
            for i, row, max_bound, min_score in zip(
                batch, bounds, max_bounds, min_scores[batch].tolist()
            ):
                if max_bound > _bound_threshold(min_score, len(queries[i])):
                    hits[i] = self._best(queries[i], row, min_score, k)
        return hits

    def _impacts(self, doc_idx: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts * (self._k1 + 1.0) / (counts + self._damping.take(doc_idx))

    def _hold(
        self,
        documents: slice,
        doc_idx: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Add postings, sorted by document, to the forward index and update the block maxima.

        Return a mask of the postings that belong to short lists.
        """
        offsets = np.searchsorted(
            doc_idx, np.arange(documents.start, documents.stop + 1)
        )
        self._by_document.put(documents, np.diff(offsets), terms, counts)
        is_short = np.ones(len(doc_idx), bool)
        for doc_range, list_ids, runs, maxima in self._sections:
            start, stop = np.searchsorted(doc_idx, [doc_range.start, doc_range.stop])
            # The last slot is a sentinel for terms whose lists are short in every section.
            list_to_column = np.full(len(self._long_terms) + 1, -1)
            list_to_column[list_ids] = np.arange(len(list_ids))
            columns = list_to_column.take(self._long_list.take(terms[start:stop]))
            long_idx = np.flatnonzero(columns >= 0)
            columns = columns[long_idx]
            long_idx = long_idx + start
            flat_idx = (
                _assign_blocks(runs)[doc_idx[long_idx] - doc_range.start]
                * len(list_ids)
                + columns
            )
            impacts = self._impacts(doc_idx[long_idx], counts[long_idx]).astype(
                np.float32
            )
            np.maximum.at(maxima.reshape(-1), flat_idx, impacts)
            is_short[long_idx] = False
        return is_short

    def _look_up(self, terms: pa.ListArray, weights: pa.ListArray) -> list[np.ndarray]:
        """Map each query's terms to shard term ids, dropping unknown terms, and store weights."""
        encoded = terms.flatten().dictionary_encode()
        query_codes = encoded.indices.to_numpy()
        code_weights = np.zeros(len(encoded.dictionary))
        code_weights[query_codes] = weights.flatten().to_numpy()
        codes = pc.index_in(self._terms, encoded.dictionary).fill_null(-1).to_numpy()
        matched_terms = np.flatnonzero(codes >= 0)
        self._weigh(matched_terms, code_weights[codes[matched_terms]])
        code_to_term = np.full(len(code_weights), -1, np.int32)
        code_to_term[codes[matched_terms]] = matched_terms
        end_offsets = np.cumsum(terms.value_lengths().to_numpy())
        return [
            term_ids[term_ids >= 0]
            for term_ids in np.split(code_to_term[query_codes], end_offsets)[:-1]
        ]

    def _weigh(self, terms: np.ndarray, weights: np.ndarray) -> None:
        """Precompute the score contributions of the terms' short lists, once for all queries."""
        changed_terms = terms[self._weights[terms] != weights]
        self._weights[terms] = weights
        sizes = self._short.sizes[changed_terms]
        for batch in slice_by_size(sizes, _POSTINGS_PER_BATCH):
            postings = self._short.take(changed_terms[batch])
            doc_idx = postings["number"]
            counts = postings["count"]
            term_scores = self._weights[changed_terms[batch]].repeat(
                sizes[batch]
            ) * self._impacts(doc_idx, counts)
            self._short.put(
                changed_terms[batch], sizes[batch], term_scores, doc_idx, counts
            )

    def _long_weights(self, long_lists: list[np.ndarray]) -> np.ndarray:
        """Build a query-by-long-list weight matrix, with 0 for lists that a query does not use."""
        query_idx = np.repeat(np.arange(len(long_lists)), list(map(len, long_lists)))
        list_ids = np.concatenate(long_lists)
        weights = np.zeros((len(long_lists), len(self._long_terms)), np.float32)
        weights[query_idx, list_ids] = self._weights[self._long_terms].take(list_ids)
        return weights

    def _bound_long_lists(
        self,
        weights: np.ndarray,
        coarse_bounds: np.ndarray,
        use_blocks: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        """Fill `bounds` with an upper bound on the long-list score for each query and document."""
        for section, section_bounds, query_mask in zip(
            self._sections, coarse_bounds.T, use_blocks.T
        ):
            bounds[~query_mask, section.documents] = section_bounds[~query_mask, None]
            block_bounds = (
                weights[query_mask].take(section.lists, axis=1) @ section.maxima.T
            )
            offset = section.documents.start
            for size, num_blocks in section.runs:
                run = bounds[:, offset : offset + size * num_blocks].reshape(
                    len(bounds), size, num_blocks
                )
                run[query_mask] = block_bounds[:, None, :num_blocks]
                block_bounds = block_bounds[:, num_blocks:]
                offset = offset + size * num_blocks

    def _add_short_lists(self, terms: np.ndarray, bounds: np.ndarray) -> float:
        """Add the terms' short-list scores to `bounds` and return the highest bound."""
        postings = self._short.take(terms)
        np.add.at(bounds, postings["number"], postings["gain"])
        self.added += len(postings)
        return float(bounds.max(initial=0))

    def _best(
        self, terms: np.ndarray, bounds: np.ndarray, min_score: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the top k, scoring the highest bounds first and raising the threshold per batch."""
        candidates = _sparse_flatnonzero(
            bounds > np.float32(_bound_threshold(min_score, len(terms)))
        )
        (top_docs, scores), batch_size = _NO_HITS, k * _INITIAL_CANDIDATES_PER_HIT
        while len(candidates):
            if len(candidates) > batch_size:
                candidates = candidates[
                    np.argpartition(bounds[candidates], -batch_size)
                ]
            candidates, batch, batch_size = (
                candidates[:-batch_size],
                candidates[-batch_size:],
                _CANDIDATES_PER_BATCH,
            )
            batch_scores = self._scores(batch, terms)
            above_threshold = batch_scores > _tie_threshold(min_score)
            top_docs = np.concatenate([top_docs, batch[above_threshold]])
            scores = np.concatenate(
                [scores, batch_scores[above_threshold].round(SCORE_DECIMALS)]
            )
            top_idx = np.lexsort((self._id_rank[top_docs], -scores))[:k]
            top_docs = top_docs[top_idx]
            scores = scores[top_idx]
            if len(top_docs) == k:
                min_score = max(min_score, scores[-1])
                candidates = candidates[
                    bounds[candidates] > _bound_threshold(min_score, len(terms))
                ]
        return top_docs, scores

    def _scores(self, candidates: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Compute the exact BM25 scores of the candidate documents."""
        self.evaluated += len(candidates)
        entries = self._by_document.take(candidates)
        self._is_asked.put(terms, True)
        (matches,) = self._is_asked.take(entries["term"]).nonzero()
        self._is_asked.put(terms, False)
        candidate_idx = (
            self._by_document.sizes[candidates]
            .cumsum()
            .searchsorted(matches, side="right")
        )
        weights = self._weights.take(entries["term"][matches])
        term_scores = weights * self._impacts(
            candidates[candidate_idx], entries["count"][matches]
        )
        return np.bincount(candidate_idx, term_scores, minlength=len(candidates))


def _bound_threshold(score: float, num_terms: int) -> float:
    """Return the pruning threshold for bounds, with a margin for accumulated float32 rounding."""
    return _tie_threshold(score) / _ROUNDING_FACTOR ** (num_terms + 8)


def _tie_threshold(score: float) -> float:
    """Return the score a candidate must exceed, admitting rounded ties that could win on doc_id."""
    return max(0.0, score - 10**-SCORE_DECIMALS)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` for a sparse mask, skipping false values eight at a time."""
    packed = np.packbits(mask)
    (byte_idx,) = (packed != 0).nonzero()
    (bit_idx,) = np.unpackbits(packed[byte_idx]).view(bool).nonzero()
    return byte_idx[bit_idx >> 3] * 8 + (bit_idx & 7)


def _flatten(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _plan_layout(
    posting_lists: list[np.ndarray], lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[_Section]]:
    """Return the new document order, the lists that are long in any section, and the sections.

    `posting_lists` are the longest posting lists, longest first, and `lengths` are relative to the
    mean. Each section's block maxima are initialized to zero.
    """
    section_ids = _cluster_by_vocabulary(posting_lists, len(lengths))
    order = np.lexsort((lengths, section_ids))
    end_offsets = np.cumsum(np.bincount(section_ids, minlength=1)).tolist()
    doc_ranges = list(map(slice, [0, *end_offsets], end_offsets))
    runs = [_block_runs(lengths[order[doc_range]]) for doc_range in doc_ranges]
    block_counts = [sum(count for _, count in section_runs) for section_runs in runs]
    section_lists = _select_long_lists(posting_lists, section_ids, block_counts)
    long_list_ids = np.unique(np.concatenate(section_lists))
    maxima = [
        np.zeros((count, len(list_ids)), np.float32)
        for count, list_ids in zip(block_counts, section_lists)
    ]
    return (
        order,
        long_list_ids,
        list(
            map(
                _Section,
                doc_ranges,
                map(long_list_ids.searchsorted, section_lists),
                runs,
                maxima,
            )
        ),
    )


def _block_runs(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Return (block size, block count) pairs, given ascending relative document lengths."""
    runs = []
    for size in _BLOCK_SIZES:
        num_eligible = (
            np.count_nonzero(lengths * size <= _BLOCK_LENGTH)
            if size > 1
            else len(lengths)
        )
        runs.append((size, num_eligible // size))
        lengths = lengths[num_eligible - num_eligible % size :]
    return runs


def _assign_blocks(runs: list[tuple[int, int]]) -> np.ndarray:
    """Return the block index of each document in the runs."""
    end_offsets = np.cumsum([count for _, count in runs])
    return np.concatenate(
        [
            np.tile(np.arange(end - count, end), size)
            for (size, count), end in zip(runs, end_offsets)
        ]
    )


def _cluster_by_vocabulary(
    posting_lists: list[np.ndarray], documents: int
) -> np.ndarray:
    """Assign documents to sections by spherical k-means on the presence of the most frequent terms.

    Centroids are fitted on an evenly spaced sample, then each document is assigned to the nearest.
    """
    num_sections = min(_SECTIONS, documents // _MIN_SECTION_DOCUMENTS)
    if num_sections < 2:
        return np.zeros(documents, np.intp)
    posting_lists = posting_lists[: min(_SECTION_TERMS, _MAX_BLOCK_MAXIMA // documents)]
    term_doc_matrix = np.zeros((len(posting_lists), documents), np.float32)
    for row, doc_idx in zip(term_doc_matrix, posting_lists):
        row[doc_idx] = 1
    sample = _l2_normalize(
        term_doc_matrix[:, :: -(-documents // _SECTION_SAMPLE_SIZE)].T
    )
    rng = np.random.default_rng(0)
    distances = np.ones(len(sample))
    centroids = []
    for _ in range(num_sections):
        centroids.append(
            sample[np.argmax(distances / rng.exponential(size=len(sample)))]
        )
        distances = np.minimum(distances, 1 - sample @ centroids[-1])
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.argmax(centroids @ sample.T, axis=0)
        centroids = _l2_normalize((labels == np.arange(num_sections)[:, None]) @ sample)
    return np.argmax(centroids @ term_doc_matrix, axis=0)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _select_long_lists(
    posting_lists: list[np.ndarray], section_ids: np.ndarray, block_counts: list[int]
) -> list[np.ndarray]:
    """Select each section's lists that benefit most from skipping, within the memory limits.

    A long list costs one step per block for every query that needs the section's block bounds,
    while a short list only costs the queries containing its term. Queries are assumed to resemble
    the documents, so about as many need block bounds as contain one of the section's top terms.
    """
    sizes = np.zeros((len(block_counts), len(posting_lists)))
    for sizes_by_section, doc_idx in zip(sizes.T, posting_lists):
        sizes_by_section[:] = np.bincount(
            section_ids.take(doc_idx), minlength=len(block_counts)
        )
    max_lists = min(
        _MAX_LONG_LISTS_PER_SECTION, _MAX_BLOCK_MAXIMA // max(1, sum(block_counts))
    )
    doc_freqs, selected = sizes.sum(axis=0), []
    for list_sizes, num_blocks in zip(sizes, block_counts):
        expected_queries = (
            np.median(doc_freqs[np.argsort(-list_sizes)[:16]]) if posting_lists else 0
        )
        costs = doc_freqs * list_sizes * _POSTING_COST
        num_eligible = np.count_nonzero(costs > expected_queries * num_blocks)
        selected.append(
            np.argsort(-costs, kind="stable")[: min(max_lists, num_eligible)]
        )
    return selected
