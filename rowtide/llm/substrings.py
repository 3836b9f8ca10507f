"""Substring deduplication using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a complete block.
Any duplicate of that window therefore has a rolling half-window that matches the block. Hits are extended in both
directions into maximal matches, which are verified against the source text.

Texts are shuffled once, into groups of bounded size. After that, groups only exchange packets with the owners
of hash ranges. Each group deduplicates what it sends, so a frequent passage does not cause task skew.

1. *Probe.* Groups send the hashes of their blocks and of all their rolling half-windows. Owners index the blocks
   and respond with a bitmap of hits.
2. *Extend.* A block can occur in many documents, and the match does not necessarily continue in the first one.
   Instead of checking them all, each hit is expanded left and right into the full windows around it, and owners
   look up each window's first occurrence. Adjacent windows with the same source are chained into a match.
3. *Verify.* Matches are compared word for word with their sources, one fixed-size page of words at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowtide.llm import golomb, varints
from rowtide.llm.arrays import (
    TokenizedTexts,
    sort_and_cap_duplicates,
    coverage_mask,
    to_binary_array,
    distinct,
    lengths_to_offsets,
    find_indices,
    concat_ranges,
    rolling_hashes,
    find_run_offsets,
    mix_hashes,
)
from rowtide.llm.corpus import assign_balanced_groups
from rowtide.llm.tasks import map_cogroups, map_groups
from rowtide.operators.rows import aggregate

_ANCHOR_BITS = 30
_WORDS_PER_PAGE = 128
_SENTINEL_ID = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    documents: DataFrame, *, window_words: int = 50, group_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, so a
    passage is removed from every document except the first that contains it. Returns one row per input row, with
    ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the maximal spans, as ``start`` and ``n_words``) and
    ``text`` (the remaining words joined by single spaces). Null text is treated as empty. Duplicates within a
    document, or between rows with the same id, are kept.

    A task holds about ``group_bytes`` of text at a time, and roughly 25 times that in intermediate arrays. Larger
    groups fit more entries into each packet but do not change the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    groups, n_groups = assign_balanced_groups(documents, group_bytes)
    search = _DuplicateSubstringSearch(window_words, n_groups)

    def cogroup_with_documents(messages: DataFrame, step, schema: str) -> DataFrame:
        return map_cogroups(
            groups,
            messages,
            "group",
            lambda docs, received: step(_DocumentGroup(docs), received),
            schema,
        )

    routing_schema = "group long, owner long"
    anchors = map_groups(
        groups,
        "group",
        search.send_anchors,
        f"{routing_schema}, is_index boolean, packet binary",
    )
    hits = map_groups(
        anchors, "owner", search.probe_index, f"{routing_schema}, bitmap binary"
    )
    windows = cogroup_with_documents(
        hits, search.widen_hits, f"{routing_schema}, packet binary"
    )
    sources = map_groups(
        windows, "owner", search.name_sources, "group long, packet binary"
    )
    matches = cogroup_with_documents(
        sources,
        search.chain_repeats,
        "group long, start long, stop long, source_group long, page long, skipped int, n_words int, words string",
    )
    page_requests = matches.selectExpr("source_group AS group", "page").distinct()
    pages = cogroup_with_documents(
        page_requests,
        search.read_pages,
        "source_group long, page long, page_words string",
    )
    # Both join inputs come directly from a shuffle, so AQE can split the skewed partition of a heavily referenced page.
    joined = matches.join(pages, ["source_group", "page"])
    exact_match_expr = "bool_and(array_join(slice(split(page_words, ' '), skipped + 1, n_words), ' ') = words)"
    verified = aggregate(
        joined, ["group", "start", "stop"], is_exact=exact_match_expr
    ).filter("is_exact")
    return cogroup_with_documents(
        verified,
        search.remove,
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, n_words: long>>, text string",
    )


class _DocumentGroup:
    """A group's documents sorted by id. Word positions are group-wide and deterministic across passes and retries."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["group"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.words = TokenizedTexts(rows["text"].combine_chunks())
        self._word_hashes = None

    def hashes(self, width: int) -> np.ndarray:
        """Return the rolling hash of the ``width`` words starting at each position."""
        if self._word_hashes is None:
            self._word_hashes = self.words.hashes()
        return mix_hashes(rolling_hashes(self._word_hashes, width)).view(np.int64)

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(_SENTINEL_ID).to_numpy()[
            np.searchsorted(self.words.first, positions, "right") - 1
        ]


class _DuplicateSubstringSearch:
    """The search steps, in execution order. Uses as many hash-range owners as groups to keep their sizes similar."""

    def __init__(self, window: int, n_groups: int):
        self.window = window
        self.block = (window + 1) // 2
        self.n_groups = n_groups

    def send_anchors(self, rows: pa.Table):
        """Send each owner one packet of deduplicated block keys and one of deduplicated probe keys."""
        group = _DocumentGroup(rows)
        keys = self._anchor_keys(group)
        n_blocks = group.words.counts // self.block
        block_starts = np.repeat(
            group.words.first[:-1], n_blocks
        ) + self.block * concat_ranges(np.zeros_like(n_blocks), n_blocks)
        index_owners, index = golomb.encode_packets(
            distinct(keys[block_starts]), _ANCHOR_BITS
        )
        probe_owners, probes = golomb.encode_packets(
            sort_and_cap_duplicates(keys[group.words.windows(self.block)]), _ANCHOR_BITS
        )
        owners = np.append(index_owners, probe_owners)
        packets = pa.concat_arrays([index, probes])
        return (
            np.full(len(owners), group.number),
            owners,
            np.arange(len(owners)) < len(index),
            packets,
        )

    def probe_index(self, received: pa.Table):
        """Return a bitmap per sender, marking the probes that match an indexed block and occur more than once."""
        index = golomb.decode(received.filter(received["is_index"])["packet"])[0]
        probe_rows = received.filter(pc.invert(received["is_index"]))
        keys, offsets = golomb.decode(probe_rows["packet"])
        sorted_keys = np.sort(keys)
        duplicate_keys = distinct(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        anchors = duplicate_keys[find_indices(duplicate_keys, index) >= 0]
        bitmaps = golomb.bitmaps(find_indices(keys, anchors) >= 0, offsets)
        return probe_rows["group"].to_numpy(), probe_rows["owner"].to_numpy(), bitmaps

    def widen_hits(self, group: _DocumentGroup, responses: pa.Table):
        """Send each owner the distinct windows around the hits, with each window's first position in the group."""
        positions = group.words.windows(self.block)
        keys = self._anchor_keys(group)[positions]
        probes = sort_and_cap_duplicates(keys)
        is_hit = golomb.unpack_bitmaps(
            responses.sort_by("owner")["bitmap"],
            find_run_offsets(probes >> _ANCHOR_BITS),
        )
        hits = positions[find_indices(keys, probes[is_hit]) >= 0]

        starts = group.words.windows(self.window)
        starts = starts[
            coverage_mask(
                np.maximum(hits - self.block + 1, 0), hits + 1, len(group.words)
            )[starts]
        ]
        hashes = group.hashes(self.window)
        starts = starts[np.sort(np.unique(hashes[starts], return_index=True)[1])]
        hash_quotients, owners = np.divmod(hashes[starts], self.n_groups)
        owners, packets = varints.packets(
            owners, hash_quotients, starts, group.ids_at(starts)
        )
        return np.full(len(owners), group.number), owners, packets

    def name_sources(self, received: pa.Table):
        """Reply to each sender with the document id and location of each window's first occurrence."""
        received = received.sort_by("group")
        (hashes, starts, ids), offsets = varints.decode(received["packet"], 3)
        senders = np.repeat(received["group"].to_numpy(), np.diff(offsets))
        order = np.lexsort((ids, hashes))
        bounds = find_run_offsets(hashes[order])
        earliest = np.empty_like(order)
        earliest[order] = np.repeat(order[bounds[:-1]], np.diff(bounds))
        return varints.packets(
            senders, starts, ids[earliest], senders[earliest], starts[earliest] - starts
        )

    def chain_repeats(self, group: _DocumentGroup, responses: pa.Table):
        """Chain windows that have an earlier source into matches, then split them at source page boundaries."""
        query_positions, source_ids, source_groups, shifts = varints.decode(
            responses["packet"], 4
        )[0]
        hashes = group.hashes(self.window)
        positions = group.words.windows(self.window)
        response_idx = find_indices(hashes[positions], hashes[query_positions])
        positions = positions[response_idx >= 0]
        response_idx = response_idx[response_idx >= 0]
        has_earlier_source = source_ids[response_idx] < group.ids_at(positions)
        positions = positions[has_earlier_source]
        response_idx = response_idx[has_earlier_source]
        source_groups = source_groups[response_idx]
        shifts = (query_positions + shifts)[response_idx] - positions

        first_idx, last_idx = self._covering_chains(positions, source_groups, shifts)
        starts = positions[first_idx]
        stops = positions[last_idx] + self.window
        shifts = shifts[first_idx]
        first_pages = (starts + shifts) // _WORDS_PER_PAGE
        n_pages = (stops + shifts - 1) // _WORDS_PER_PAGE - first_pages + 1
        pages = concat_ranges(first_pages, n_pages)
        match_columns = [starts, stops, shifts, source_groups[first_idx]]
        starts, stops, shifts, source_groups = np.repeat(match_columns, n_pages, axis=1)
        page_starts = pages * _WORDS_PER_PAGE - shifts
        chunk_starts = np.maximum(starts, page_starts)
        chunk_stops = np.minimum(stops, page_starts + _WORDS_PER_PAGE)
        words = list(group.words.joined(chunk_starts, chunk_stops))
        group_ids = np.full(len(pages), group.number)
        return (
            group_ids,
            starts,
            stops,
            source_groups,
            pages,
            chunk_starts - page_starts,
            chunk_stops - chunk_starts,
            words,
        )

    def read_pages(self, group: _DocumentGroup, page_requests: pa.Table):
        pages = page_requests["page"].to_numpy()
        words = group.words.joined(
            pages * _WORDS_PER_PAGE,
            np.minimum((pages + 1) * _WORDS_PER_PAGE, len(group.words)),
        )
        return np.full(len(pages), group.number), pages, list(words)

    def remove(self, group: _DocumentGroup, matches: pa.Table):
        words = group.words
        is_removed = coverage_mask(
            matches["start"].to_numpy(), matches["stop"].to_numpy(), len(words)
        )
        sizes = np.diff(words.starts)
        remaining = to_binary_array(
            words.data[np.repeat(~is_removed, sizes)],
            lengths_to_offsets(sizes * ~is_removed)[words.first],
        )
        text = pc.ascii_rtrim(remaining.cast(pa.string()), " ")
        return (
            group.doc_ids,
            words.counts,
            words.per_text(is_removed),
            words.spans(is_removed),
            text,
        )

    def _anchor_keys(self, group: _DocumentGroup) -> np.ndarray:
        """Return short hashes whose high bits identify the owner. A false positive only adds lookups of nearby windows."""
        return group.hashes(self.block) % (self.n_groups << _ANCHOR_BITS)

    def _covering_chains(
        self, positions: np.ndarray, *source_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last window indices of chains covering all words in the windows at ``positions``.

        In periodic text, every window can form its own chain. To cover a run of consecutive windows, it is enough
        to keep the chains containing its last window or a window whose offset is a multiple of the window length.
        """
        run_keys = positions - np.arange(len(positions))
        run_offsets = find_run_offsets(run_keys)
        chain_offsets = find_run_offsets(run_keys, *source_keys)
        is_needed = (
            concat_ranges(np.zeros_like(run_offsets[1:]), np.diff(run_offsets))
            % self.window
            == 0
        )
        is_needed[run_offsets[1:] - 1] = True
        selected_chains = distinct(
            np.searchsorted(chain_offsets, np.flatnonzero(is_needed), "right") - 1
        )
        return chain_offsets[selected_chains], chain_offsets[selected_chains + 1] - 1
