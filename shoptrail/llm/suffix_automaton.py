"""Suffix automaton over a sequence of words.

See Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
"""

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Recognises all substrings of a reference, with under two states and three transitions per word."""

    def __init__(self, reference: Iterable[Hashable]):
        # Per state: transitions keyed by word, the suffix link, the length of the longest
        # substring, and the end position of the first occurrence.
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        first_ends = [-1]
        last = 0
        for position, word in enumerate(reference):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(position + 1)
            first_ends.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
        self._states = transitions, suffix_links, lengths, first_ends

    def matching_statistics(
        self, words: Iterable[Hashable], limits: Iterable[int]
    ) -> list[int]:
        """For each word, return the length of the longest reference match ending at that word.

        Only reference occurrences that end before the word's limit count. Each limit may exceed
        the previous one by at most one, which allows matching the reference against its own prefix.
        """
        transitions, suffix_links, lengths, first_ends = self._states
        state = match_length = 0
        statistics = []
        for word, limit in zip(words, limits):
            while True:
                target = transitions[state].get(word)
                if target and first_ends[target] < limit:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            statistics.append(match_length)
        return statistics
