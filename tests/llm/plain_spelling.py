"""Pure-Python reference implementation that finds spelling variants by masking or deleting each letter of each word."""

from collections import defaultdict
from itertools import permutations


def find_similar_words(words):
    neighbours = {word: set() for word in words}
    buckets = defaultdict(list)
    for word in neighbours:
        for index in range(len(word)):
            buckets[word[:index], word[index + 1 :]].append(word)
    for (prefix, suffix), bucket in buckets.items():
        for word, other in permutations(
            bucket + [prefix + suffix] * (prefix + suffix in neighbours), 2
        ):
            neighbours[word].add(other)
    return neighbours


def spelling_groups(counts, min_letters=6, min_count=5):
    counts = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_letters and n >= min_count
    }
    neighbours = find_similar_words(counts)
    parents = {}
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= 5 * counts[word]
            else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sorted(
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    )
