"""Linear-time byte-pair encoding (BPE) of a word, using backtracking instead of applying merges.

Two tokens are *compatible* if encoding their concatenation returns the same two tokens. Exactly
one segmentation of a word has all adjacent tokens compatible, and it is the word's BPE encoding
(van Antwerpen and Neubeck, 2024). The encoder tries the longest matching token first, falls back
to shorter ones, and never revisits a position it has backtracked from.
"""

from collections.abc import Mapping, Sequence

import ahocorasick

# The pair compatibility cache is populated lazily and cleared when it reaches this size.
MAX_CACHED_PAIRS = 340_000

NO_TOKEN = -1


class BacktrackingEncoder:
    """BPE encoder for words over an alphabet in which every symbol is a token.

    ``spellings`` maps each token id to its string. ``merges`` lists (left, right, merged) ids,
    highest priority first. Each merged token must come from exactly one merge, listed after those
    that produce its left and right tokens.
    """

    def __init__(
        self, spellings: Mapping[int, str], merges: Sequence[tuple[int, int, int]]
    ):
        self._n_ids = max(spellings) + 1
        self._lengths = [len(spellings.get(token, "")) for token in range(self._n_ids)]
        self._made_at = [NO_TOKEN] * self._n_ids
        self._halves = [(NO_TOKEN, NO_TOKEN)] * self._n_ids
        self._rank_of_pair: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        reachable = {token for token, symbols in spellings.items() if len(symbols) == 1}
        defined = set(reachable)
        for rank, (left, right, merged) in enumerate(merges):
            if merged in defined or left not in defined or right not in defined:
                raise ValueError(
                    f"merge {rank} repeats a token or comes before its halves"
                )
            defined.add(merged)
            # A merge is unreachable if an earlier merge crosses the boundary between its tokens.
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right)
            ):
                reachable.add(merged)
                self._made_at[merged], self._halves[merged] = rank, (left, right)
                self._rank_of_pair[left * self._n_ids + right] = rank
        self._matcher = ahocorasick.Automaton()
        for token in reachable:
            self._matcher.add_word(spellings[token], (token, self._lengths[token] - 1))
        self._matcher.make_automaton()
        self._shorter = [NO_TOKEN] * self._n_ids
        for token in reachable:
            prefixes = (
                spellings[token][:end] for end in range(self._lengths[token] - 1, 0, -1)
            )
            prefix_tokens = (
                self._matcher.get(prefix)[0]
                for prefix in prefixes
                if prefix in self._matcher
            )
            self._shorter[token] = next(prefix_tokens, NO_TOKEN)

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word as a list of token ids."""
        lengths = self._lengths
        longest_prefix = self._shorter
        cache = self._compatible
        n_ids = self._n_ids
        word_length = len(word)
        longest_match = [NO_TOKEN] * word_length
        for last_index, (token, offset) in self._matcher.iter(word):
            longest_match[last_index - offset] = token
        tokens, start, token = [], 0, longest_match[0]
        while True:
            while token == NO_TOKEN:
                longest_match[start] = NO_TOKEN
                prev_token = tokens.pop()
                start = start - lengths[prev_token]
                token = longest_prefix[prev_token]
            end = start + lengths[token]
            is_valid = end == word_length or longest_match[end] != NO_TOKEN
            if is_valid and tokens:
                is_valid = cache.get(tokens[-1] * n_ids + token)
                if is_valid is None:
                    is_valid = self._learn(tokens[-1], token)
            if not is_valid:
                token = longest_prefix[token]
                continue
            tokens.append(token)
            if end == word_length:
                return tokens
            start, token = end, longest_match[end]

    def _learn(self, left: int, right: int) -> bool:
        if len(self._compatible) >= MAX_CACHED_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[left * self._n_ids + right] = self._stay_apart(
            left, right
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible.

        Undoes the merges on both sides of the token boundary in reverse rank order, looking for a
        merge that would cross it.
        """
        token_ranks = self._made_at
        children = self._halves
        pair_ranks = self._rank_of_pair
        n_ids = self._n_ids
        rank_limit = n_ids
        while pair_ranks.get(left * n_ids + right, rank_limit) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = children[left][1]
            elif token_ranks[right] == NO_TOKEN:
                return True
            else:
                # When the same merge applies at two positions, the leftmost is applied first.
                rank_limit = token_ranks[right] + 1
                right = children[right][0]
        return False
