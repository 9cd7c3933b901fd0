"""Synthetic text generators and pure Python reference implementations of the operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def replace_random_words(rng: random.Random, words: list[str], count: int) -> str:
    changed = list(words)
    for position, word in zip(
        rng.sample(range(len(words)), count), generate_words(rng, count)
    ):
        changed[position] = word
    return " ".join(changed)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def smallest_reachable(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
