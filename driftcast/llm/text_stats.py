"""Counts that describe one whole text: sizes, symbols, repeated lines and repeated word windows."""

from __future__ import annotations

from driftcast.llm.words import SPACES, repeated_window_words, word_hashes, words

SYMBOLS = "#*$%&|<>"


def duplicate_lines(text: str) -> int:
    """Lines with at least one word that equal an earlier line of the text."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, code points in words, symbol characters, duplicate lines, words in repeated 5-word windows)."""
    if not text:
        return 0, 0, 0, 0, 0
    tokens = words(text)
    return (len(tokens), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            duplicate_lines(text), repeated_window_words(word_hashes(tokens), 5))
