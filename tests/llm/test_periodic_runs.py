"""Periodic runs against a search of every period on made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from ledgerflow.llm.periodic_runs import periodic_runs


def split(text):
    return [word for word in re.split("[\x20\x09-\x0D]+", text or "") if word]


def all_runs(words, least):
    """Every run by start, period and length, found period by period."""
    runs = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, matches in enumerate(same):
            if not matches:
                length = i - start + period
                smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
                if length >= max(least, 2 * period) and not smaller:
                    runs.append((start, period, length))
                start = i + 1
    return sorted(runs)


def without_repeats(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = np.random.default_rng(6)
    texts = [None, "", " \t\n", "Once", "\x0b Ünï  a b\r", "ab " * 500, "to be or\n" * 40 + "not", "x" * 5000, "A a " * 9]
    for _ in range(60):
        words = rng.integers(0, rng.integers(2, 5), rng.integers(1, 150))
        start = rng.integers(0, len(words))
        period = 1 + rng.integers(0, (len(words) - start) // 2 + 1)
        words[start:] = np.resize(words[start:start + period], len(words) - start)
        texts.append(" ".join(f"w{word}" for word in words))
    return texts


@pytest.mark.parametrize("least", [12, 3])
def test_runs_equal_brute_force(spark, least):
    texts = made_up_texts()
    rows = [(i // 2, text, "kept", "replaced") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string, runs string").repartition(3)
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r.row)
                 for r in periodic_runs(docs, least=least).collect())
    want = []
    for doc_id, text, *_ in rows:
        runs = all_runs(split(text), least)
        want.append((doc_id, runs, without_repeats(split(text), runs), "kept"))
    assert got == sorted(want)
    assert periodic_runs(docs.where("false")).count() == 0
