"""Vectorized :mod:`bpe` trie traversal that computes each node's last token level by level."""

from collections.abc import Container

import numpy as np
import pandas as pd

from flightmill.llm import arrays

# Fixed overhead of a vectorized level, as the equivalent number of nodes processed individually.
LEVEL_COST = 200


def choose_vectorized_depth(lengths: np.ndarray) -> int:
    """Return the length beyond which so few words remain that per-node traversal is faster."""
    longest_first = np.sort(lengths)[::-1]
    depths = np.append(longest_first, 0).astype(np.int64)
    return int(
        depths[
            np.argmin(LEVEL_COST * depths + arrays.lengths_to_offsets(longest_first))
        ]
    )


class LevelEncoder:
    """Encodes words given as symbol ids, using only the merged tokens in ``reachable``."""

    def __init__(
        self,
        ids: dict[str, int],
        merges: list[tuple[str, str]],
        reachable: Container[str],
    ) -> None:
        # The root's last token is a sentinel id that is not part of any merge.
        self._root = max(ids.values()) + 1
        self._base = self._root + 1
        triples = [
            ids[token]
            for left, right in merges
            for token in (left, right, left + right)
        ]
        self._lefts, self._rights, merged_ids = (
            np.array(triples, np.int64).reshape(-1, 3).T.copy()
        )
        self._ranks = pd.Index(self._lefts * self._base + self._rights)
        self._made_at = np.full(self._base, -1)
        self._made_at[merged_ids] = np.arange(len(merged_ids))

        # Store tokens in a reversed trie so that all tokens ending at a node lie on one path.
        paths, edges, tokens = {}, {}, {}
        for left, right in merges:
            if left + right in reachable:
                path = paths.get(right, (ids[right],)) + paths.get(left, (ids[left],))
                edge = -1
                for symbol in path:
                    edge = edges.setdefault(edge * self._base + symbol, len(edges))
                paths[left + right], tokens[edge] = path, ids[left + right]
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges), -1)
        self._token_at[list(tokens)] = list(tokens.values())
        self._widths = np.ones(self._base, np.int64)
        self._widths[list(tokens.values())] = list(map(len, paths.values()))

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of all words. Sorted input maximizes node sharing."""
        last_tokens = np.empty_like(symbols)
        positions, ends = offsets[:-1], offsets[1:]
        nodes, depth = np.zeros_like(positions), 0
        while (active := positions < ends).any():
            positions = positions[active]
            ends = ends[active]
            depth = depth + 1
            is_new_node = arrays.run_start_mask(nodes[active]) | arrays.run_start_mask(
                symbols[positions]
            )
            nodes = np.cumsum(is_new_node) - 1
            last_tokens[positions] = self._choose(
                symbols, last_tokens, positions[is_new_node], depth
            )[nodes]
            positions += 1
        return self._read_back(last_tokens, offsets)

    def _choose(
        self,
        symbols: np.ndarray,
        last_tokens: np.ndarray,
        positions: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        """Return the last tokens of the nodes at ``depth``, given their symbols' ``positions``."""
        nodes = np.arange(len(positions))
        edges = np.full(len(positions), -1)
        candidates = []
        for width in range(1, depth + 1):
            edges = self._edges.get_indexer(
                edges * self._base + symbols[positions[nodes] - (width - 1)]
            )
            nodes = nodes[edges >= 0]
            edges = edges[edges >= 0]
            tokens = self._token_at[edges]
            matched = nodes[tokens >= 0]
            tokens = tokens[tokens >= 0]
            if width < depth:
                candidates.append(
                    (matched, last_tokens[positions[matched] - width], tokens)
                )
            else:
                candidates.append((matched, np.full(len(matched), self._root), tokens))
            if not len(nodes):
                break
        nodes, prev_tokens, tokens = map(np.concatenate, zip(*candidates))
        # Exactly one last token is compatible with its prefix: a candidate, or else the symbol.
        pair_codes, pairs = pd.factorize(prev_tokens * self._base + tokens)
        compatible = np.flatnonzero(
            self._stay_apart(*np.divmod(pairs, self._base))[pair_codes]
        )
        selected = symbols[positions]
        selected[nodes[compatible]] = tokens[compatible]
        return selected

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check which token pairs stay unmerged; vectorized :meth:`bpe.TrieEncoder.stay_apart`."""
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limit = len(self._ranks)
        while len(pairs):
            ranks = self._ranks.get_indexer(left * self._base + right)
            would_merge = (ranks >= 0) & (ranks < rank_limit)
            is_compatible[pairs[would_merge]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            max_rank = np.maximum(left_rank, right_rank)
            active = np.flatnonzero(~would_merge & (max_rank >= 0))
            pairs = pairs[active]
            max_rank = max_rank[active]
            split_right = (right_rank >= left_rank)[active]
            left = np.where(split_right, left[active], self._rights[max_rank])
            right = np.where(split_right, self._lefts[max_rank], right[active])
            rank_limit = max_rank + split_right
        return is_compatible

    def _read_back(
        self, last_tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_token_end = np.zeros(len(last_tokens), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            is_token_end[positions] = True
            positions -= self._widths[last_tokens[positions]]
        return (
            last_tokens[is_token_end],
            arrays.lengths_to_offsets(is_token_end)[offsets],
        )
