"""Align two tokenizations of the same bytes.

Each side's cumulative byte end offsets are matched by hash lookup. The offsets common to both
sides split the two id lists into *groups*: the shortest token spans that decode to the same bytes.
A *link* pairs two tokens whose byte ranges overlap, so it never crosses a group boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formcast.llm.batches import (
    as_lists,
    sizes_to_offsets,
    get_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


@dataclass(frozen=True)
class TokenGroups:
    """Token alignment for a batch of concatenated texts. Token indices span the whole batch.

    ``a_cuts`` and ``b_cuts`` are the group offsets into each side's tokens. Link *n* pairs the
    tokens ``a_linked[n]`` and ``b_linked[n]``.
    """

    a_ids: pa.ListArray
    b_ids: pa.ListArray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray

    @classmethod
    def of(
        cls,
        a_ids: pa.ListArray,
        b_ids: pa.ListArray,
        a_sizes: np.ndarray,
        b_sizes: np.ndarray,
    ) -> TokenGroups:
        """Align id lists that decode to the same bytes, given the byte length of each id."""
        a_ends = np.cumsum(a_sizes[a_ids.flatten().to_numpy()])
        b_ends = np.cumsum(b_sizes[b_ids.flatten().to_numpy()])
        matching_b_idx = pc.index_in(a_ends, value_set=pa.array(b_ends))
        last_b = matching_b_idx.fill_null(-1).to_numpy().astype(np.int64)
        is_shared_end = last_b >= 0
        a_cuts = np.append(0, np.flatnonzero(is_shared_end) + 1)
        b_cuts = np.append(0, last_b[is_shared_end] + 1)

        # Links are monotonic within a group: each A token starts in the B token where the previous
        # one ended, and only the group's first A token starts at a new B token.
        last_b[~is_shared_end] = np.searchsorted(b_ends, a_ends[~is_shared_end])
        first_b = np.append(0, last_b + is_shared_end)[:-1]
        link_counts = last_b + 1 - first_b
        a_linked = offsets_to_segment_ids(sizes_to_offsets(link_counts))
        return cls(
            a_ids, b_ids, a_cuts, b_cuts, a_linked, concat_ranges(first_b, link_counts)
        )

    def group_offsets(self) -> np.ndarray:
        """Return each text's offset into the groups."""
        return np.searchsorted(self.a_cuts, get_offsets(self.a_ids))

    def link_offsets(self) -> np.ndarray:
        """Return each text's offset into the links."""
        return np.searchsorted(self.a_linked, get_offsets(self.a_ids))

    def linked_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token ids of every link."""
        a_ids = self.a_ids.flatten().to_numpy()
        b_ids = self.b_ids.flatten().to_numpy()
        return a_ids[self.a_linked], b_ids[self.b_linked]

    def notation(self) -> pa.StringArray:
        """Format each text's groups as decimal ids, in the form ``a1,a2|b1;a3|b2,b3``."""
        sides = (
            pc.binary_join(as_lists(ids.flatten().cast(pa.string()), offsets), ",")
            for ids, offsets in ((self.a_ids, self.a_cuts), (self.b_ids, self.b_cuts))
        )
        groups = pc.binary_join_element_wise(*sides, "|")
        return pc.binary_join(as_lists(groups, self.group_offsets()), ";")

    def positions(self) -> dict[str, pa.ListArray]:
        """Return each text's group starts and links as text-relative ``a``, ``b`` token indices."""

        def split_by_text(
            a: np.ndarray, b: np.ndarray, offsets: np.ndarray
        ) -> pa.ListArray:
            text_idx = offsets_to_segment_ids(offsets)
            relative_idx = [
                a - get_offsets(self.a_ids)[text_idx],
                b - get_offsets(self.b_ids)[text_idx],
            ]
            fields = [pa.array(side, pa.int32()) for side in relative_idx]
            return as_lists(pa.StructArray.from_arrays(fields, ["a", "b"]), offsets)

        return {
            "group_starts": split_by_text(
                self.a_cuts[:-1], self.b_cuts[:-1], self.group_offsets()
            ),
            "links": split_by_text(self.a_linked, self.b_linked, self.link_offsets()),
        }
