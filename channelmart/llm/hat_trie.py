"""A HAT-trie for counting word id sequences in vectorized batches.

A node range-partitions its keys across its children by first id. Each child starts as a hash
container. When it fills up, it is split in two; if most of its keys share a first id, that id
bursts into its own node, which stores only the key suffixes. As a result, the trie is deep only
under frequent prefixes, and hash tables are never resized.

See Askitis and Sinha, "HAT-trie: a cache-conscious trie-based data structure for strings", 2007.
"""

from __future__ import annotations

import numpy as np

from channelmart.llm.batches import sizes_to_offsets, mix_hashes

ID_TYPE = np.dtype(np.uint32)

# (keys, counts): a matrix with one row of ids per key, and each key's count.
Entries = tuple[np.ndarray, np.ndarray]


class Container:
    """An open-addressing hash table, considered full at a load factor of 0.5."""

    def __init__(self, width: int, capacity: int):
        num_slots = 1 << (2 * capacity - 1).bit_length()
        self._width = width
        self._keys = np.zeros(num_slots, f"S{width * ID_TYPE.itemsize}")
        self._counts = np.zeros(num_slots, np.int64)
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        hashes = np.zeros(len(keys), np.uint64)
        for ids in keys.T:
            hashes = mix_hashes(hashes + ids)
        slot_mask = len(self._counts) - 1
        slots = hashes.view(np.int64) & slot_mask
        keys = np.ascontiguousarray(keys).view(self._keys.dtype).ravel()
        stride = 0
        while len(keys):
            # When distinct keys collide on an empty slot, one claims it and the rest keep probing.
            free = np.flatnonzero(self._counts[slots] == 0)
            self._keys[slots[free]] = keys[free]
            is_match = self._keys[slots] == keys
            np.add.at(self._counts, slots, counts * is_match)
            collisions = np.flatnonzero(~is_match)
            stride = stride + 1
            keys = keys[collisions]
            counts = counts[collisions]
            slots = (slots[collisions] + stride) & slot_mask
        self.size = np.count_nonzero(self._counts)

    def entries(self) -> Entries:
        occupied = np.flatnonzero(self._counts)
        return (
            self._keys[occupied].view(ID_TYPE).reshape(-1, self._width),
            self._counts[occupied],
        )


class Node:
    """A subtree for keys of ``width`` ids. Containers burst when they exceed ``capacity`` keys."""

    def __init__(self, width: int, capacity: int):
        self._width, self._capacity = width, capacity
        self._first_ids = [0]
        self.children: list[Container | Node] = [Container(width, capacity)]

    @property
    def size(self) -> int:
        """The number of distinct keys."""
        return sum(child.size for child in self.children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        # A container within capacity can always fit a batch this size, even if every key is new.
        batch_size = max(self._capacity // 2, 1)
        for start in range(0, len(keys), batch_size):
            self._deal(
                keys[start : start + batch_size], counts[start : start + batch_size]
            )

    def entries(self) -> Entries:
        """Return all keys and their counts, in no particular order."""
        child_entries = []
        for first_id, child in zip(self._first_ids, self.children, strict=True):
            keys, counts = child.entries()
            if isinstance(child, Node):
                keys = np.column_stack([np.full(len(keys), first_id, ID_TYPE), keys])
            child_entries.append((keys, counts))
        keys, counts = zip(*child_entries, strict=True)
        return np.concatenate(keys), np.concatenate(counts)

    def _deal(self, keys: np.ndarray, counts: np.ndarray) -> None:
        child_indices = np.searchsorted(self._first_ids, keys[:, 0], side="right") - 1
        order = np.argsort(
            child_indices.astype(np.min_scalar_type(len(self.children))), kind="stable"
        )
        offsets = sizes_to_offsets(np.bincount(child_indices))
        # Iterate in reverse because a burst shifts the indices of later children.
        for child_idx in np.flatnonzero(np.diff(offsets))[::-1]:
            rows = order[offsets[child_idx] : offsets[child_idx + 1]]
            child = self.children[child_idx]
            if isinstance(child, Node):
                child.add(keys.take(rows, axis=0)[:, 1:], counts[rows])
                continue
            child.add(keys.take(rows, axis=0), counts[rows])
            if child.size > self._capacity:
                self._burst(child_idx)

    def _burst(self, child_idx: int) -> None:
        keys, counts = self.children[child_idx].entries()
        half = len(keys) // 2
        median_id = int(np.partition(keys[:, 0], half)[half])
        first_ids = [self._first_ids[child_idx], median_id]
        children: list = [Container(self._width, self._capacity) for _ in first_ids]
        if np.count_nonzero(keys[:, 0] == median_id) > half:
            first_ids.append(median_id + 1)
            children.insert(1, Node(self._width - 1, self._capacity))
        (
            self._first_ids[child_idx : child_idx + 1],
            self.children[child_idx : child_idx + 1],
        ) = (first_ids, children)
        self.add(keys, counts)
