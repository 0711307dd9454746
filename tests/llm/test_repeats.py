"""Repetitions of words against a search of every lag at every place."""

import random

from rowtide.llm import repeats
from rowtide.llm.queries import report_runs


def every_run(words):
    """All runs as (start, length, period)."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[at : end + period]
            if end > at and len(run) >= max(12, 2 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((at, len(run), period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a " * 12, "a " * 11, "a b c d e f " * 2, "é ü\t" * 7, "x " * 3000, " ".join(f"w{i}" for i in range(5000))]
    texts.append(" ".join(("a " * 40 + "b").split() * 9))
    for _ in range(300):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 30]))}" for _ in range(rng.randrange(80))]
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 15)
        for i in range(at, len(words)):
            words[i] = words[at + (i - at) % period]
        texts.append(" ".join(words + rng.choice([[], ["end"], words[:9]])))
    return texts


def test_runs_equal_a_search_of_all_lags(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k // 2, t, "clash") for k, t in enumerate(texts)], "doc_id int, text string, runs string")
    got = repeats.find_runs(docs).collect()
    assert len(got) == len(texts) and got[0].text is None
    for row in got:
        words = (row.text or "").split()
        runs = every_run(words)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "x " + "c " * 12), (2, "none"), (None, None)], "doc_id long, text string")
    first, *others = report_runs(docs).collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 12, 2, 6000)
    assert all(r.n_runs == 0 and r.start is None and r.runs_sha256.startswith("e3b0c442") for r in others)


def test_no_rows(spark):
    assert repeats.find_runs(spark.createDataFrame([], "text string")).count() == 0
