"""Random placeholder text for the built-in training examples of models that use text structure rather than vocabulary."""

from __future__ import annotations

import random

_CONSONANTS = "bcdfghklmnprstvw"
_VOWELS = "aeiouaeioué"
_SYLLABLE_COUNTS = (1, 1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 6, 8, 11)


def random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice(_CONSONANTS) + rng.choice(_VOWELS)
        for _ in range(rng.choice(_SYLLABLE_COUNTS))
    )


def random_phrase(rng: random.Random, n_words: int) -> str:
    return " ".join(random_word(rng) for _ in range(n_words)).capitalize()


def random_sentence(rng: random.Random, n_words: int) -> str:
    *leading_words, last_word = random_phrase(rng, n_words).split()
    return (
        "".join(
            f"{word}, " if rng.random() < 0.08 else f"{word} " for word in leading_words
        )
        + f"{last_word}."
    )
