"""Periodic runs against a brute-force search. All texts are made up for the tests."""

import random
from fractions import Fraction

from seaframe.llm import runs


def all_runs(word):
    """Every run, by trying each period at each start."""
    found = []
    for period in range(1, len(word) // 4 + 1):
        start = 0
        while start + period < len(word):
            end = start
            while end + period < len(word) and word[end] == word[end + period]:
                end += 1
            length, own = end - start + period, word[start:end + period]
            smallest = not any(all(own[i] == own[i + q] for i in range(length - q)) for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def some_words(draw):
    words = [str(draw.randrange(draw.randint(1, 4))) for _ in range(draw.randint(0, 60))]
    if len(words) > 4 and draw.random() < 0.6:
        start = draw.randrange(len(words))
        period = draw.randint(1, max(1, (len(words) - start) // 3))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        if draw.random() < 0.3:
            words[draw.randrange(len(words))] = "odd"
    return words


def test_runs_equal_brute_force():
    draw = random.Random(1)
    cases = [some_words(draw) for _ in range(1500)]
    found, collapsed = runs.texts_runs([" ".join(words).encode() for words in cases])
    for words, own, text in zip(cases, found, collapsed):
        assert own == all_runs(words)
        repeats = {i for start, length, period in own for i in range(start + period, start + length)}
        assert text.decode() == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_odd_texts(spark):
    long = " ".join(["one two three"] * 20_000)
    rows = [(1, None, "s"), (2, "", "s"), (3, " \t\n", "s"), (4, "a A a A a\tA\na A", "s"), (None, "x " * 6, "s"),
            (5, "x x x x x", "s"), (6, long, "s"), (6, long, "s"), (7, "é  é  é  é  é  é ", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = runs.collapse_repeats(df.withColumnRenamed("runs", "start"), ["doc_id", "start"], "text").collect()
    assert sorted((r["doc_id"] or 0, [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found) == [
        (0, [(0, 6, 1)], "x"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 8, 2)], "a A"),
        (5, [], "x x x x x"), (6, [(0, 60_000, 3)], "one two three"), (6, [(0, 60_000, 3)], "one two three"),
        (7, [(0, 6, 1)], "é ")]
    assert runs.collapse_repeats(df.limit(0), ["doc_id"], "text").collect() == []


def test_report_names_the_strongest_run(spark):
    words = ["a"] * 6 + ["b", "c"] * 5 + ["d", "e", "f"] * 7 + ["g"] + ["h"] * 7
    top = min(all_runs(words), key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))
    row = runs.run_report(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (4, *top)
    assert row["exponent_milli"] == 7000
    assert (len(row["runs_sha256"]), len(row["collapsed_sha256"])) == (64, 64)
