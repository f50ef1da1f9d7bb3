"""Collocations, toxic passages and periodic runs against plain computations, and on odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm_rows import ODD, documents

from salesframe.llm import collocations, periodic_runs, toxicity


@pytest.fixture(scope="module")
def odd(spark):
    # Columns whose names the operators use themselves.
    return documents(spark, ODD).selectExpr("*", "1 as n", "'x' as phrase", "2 as runs", "3 as toxic", "4 as score", "5 as words")


def _counts(rows):
    """Occurrences of each phrase of up to four words within pieces, by language."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return counts, sizes


def _plain_collocations(rows, least, top):
    counts, sizes = _counts(rows)
    found = []
    for lang, seen in counts.items():
        seen = {words: n for words, n in seen.items() if n >= least}
        ranked = []
        for words, a in seen.items():
            inside = any(len(w) > len(words) and 100 * n >= 80 * a and any(
                w[i:i + len(words)] == words for i in range(len(w))) for w, n in seen.items())
            if len(words) == 1 or inside:
                continue
            score, cut = min((2_000_000 * a // (seen[words[:k]] + seen[words[k:]]), k) for k in range(1, len(words)))
            ranked.append((-score, -a, " ".join(words).encode(), seen[words[:cut]], seen[words[cut:]]))
        found += [(lang, i, phrase.decode(), -a, left, right, sizes[lang], -score)
                  for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def _phrase_rows(seed):
    rnd = random.Random(seed)
    names = ["a", "B", "b", "É", "é", "c\x1fd", "日本", "x-y", "(z)", "a'"]
    return [(i, "".join(rnd.choice(names) + rnd.choice([" ", "  ", "\t", " ", " ", ", ", "\n", ".", " "])
                        for _ in range(rnd.randint(0, 80))), rnd.choice(["en", "de", None])) for i in range(150)]


@pytest.mark.parametrize("least, top", [(3, 10_000), (8, 7)])
def test_collocations_match_a_plain_count(spark, least, top):
    rows = _phrase_rows(least)
    found = collocations.collocations(documents(spark, rows).selectExpr("*", "1 as n", "2 as a"), least, top)
    assert sorted(map(tuple, found.collect())) == _plain_collocations(rows, least, top)


def test_collocation_scores_do_not_overflow(spark):
    many = 9 * 10**18
    frequent = spark.createDataFrame([("en", "a", many), ("en", "b", many), ("en", "a b", many - 1)], "lang string, phrase string, n long")
    assert [r.score for r in collocations.best(frequent, 5).collect()] == [2_000_000 * (many - 1) // (2 * many)]


def test_collocations_of_odd_rows(spark, odd):
    found = collocations.collocations(odd).collect()
    # Only the very long text repeats itself often enough.
    assert [(r.lang, r.phrase, r.a, r.n) for r in found] == [("en", "long long long long", 49_997, 50_011)]
    assert collocations.collocations(odd.limit(0)).count() == 0


@pytest.mark.parametrize("lengths", [[1], [2, 3, 4]])
def test_tries_burst_and_spill_without_losing_phrases(lengths):
    rows = [r for r in _phrase_rows(5) if r[2]]
    all_pairs = np.full(1 << collocations.SIEVE_BITS - 5, 0xFFFFFFFF, dtype=np.uint32)
    counter = collocations.PhraseCounter(None if lengths == [1] else all_pairs, burst=5, most=20)
    found, runs = defaultdict(Counter), 0
    for i, (_, text, lang) in enumerate(rows):
        counter.add(lang, [text.encode()])
        for batch in counter.spilled(everything=i % 50 == 49 or i == len(rows) - 1):
            runs += 1
            for row in batch.to_pylist():
                found[row["lang"]][row["phrase"]] += row["n"]
    expected = {lang: Counter({" ".join(w): n for w, n in seen.items() if len(w) in lengths}) for lang, seen in _counts(rows)[0].items()}
    assert found == expected and runs > 5


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_plain_search(spark):
    rnd, texts = random.Random(2), []
    for _ in range(400):
        names, words = [f"w{i}" for i in range(rnd.choice([1, 2, 3, 9, 40]))], []
        for _ in range(rnd.randint(0, 6)):
            words += rnd.choices(names, k=rnd.randint(1, 14)) * rnd.randint(1, 4)
            words = words[:len(words) - rnd.randint(0, 2)]
        texts.append("\n ".join(words))
    rows = {r.doc_id: r for r in periodic_runs.find_runs(documents(spark, list(enumerate(texts)))).collect()}
    n_runs = 0
    for i, text in enumerate(texts):
        words, runs = text.split(), _plain_runs(text.split())
        assert [tuple(r) for r in rows[i].runs] == runs
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
        n_runs += len(runs)
    assert n_runs > 200


def test_runs_of_odd_rows(spark, odd):
    found = periodic_runs.summarise(periodic_runs.find_runs(odd)).collect()
    assert len(found) == len(ODD)
    long = [r for r in found if r.n_runs]
    assert [(r.doc_id, r.start, r.length, r.period, r.exponent_milli) for r in long] == [(6, 0, 50_000, 1, 50_000_000)]
    assert {(r.start, r.length, r.exponent_milli) for r in found if not r.n_runs} == {(None, None, None)}
    assert all(r.runs_sha256 and r.collapsed_sha256 for r in found)
    assert periodic_runs.find_runs(odd.limit(0)).count() == 0


def _plain_passages(scores):
    """The best stretch, shortest first among equals, then those to its left and right."""
    best = max(((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    start, length = -best[2], -best[1]
    end = start + length
    return (_plain_passages(scores[:start]) + [(start, length, best[0])]
            + [(end + s, n, x) for s, n, x in _plain_passages(scores[end:])])


def test_passages_are_all_maximal_ones():
    rnd = random.Random(4)
    for _ in range(400):
        # Distinct binary fractions, so that sums are exact and no two stretches tie.
        scores = [rnd.choice([-1, 1]) * (rnd.randrange(1, 4) + rnd.getrandbits(30) / 2**30) for _ in range(rnd.randint(0, 18))]
        assert toxicity.best_passages(np.array(scores)) == _plain_passages(scores)


# Made up for the test: "vile" words stand for insults.
INSULTS = ["vileone", "viletwo", "vilethree"]


def _comments(n, seed):
    rnd = random.Random(seed)
    names = ["".join(rnd.choices("aeioumnrst", k=rnd.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(n):
        words, toxic = rnd.choices(names, k=rnd.randint(20, 200)), rnd.random() < 0.3
        if toxic:
            at = rnd.randrange(len(words))
            words[at:at] = rnd.choices(INSULTS, k=4)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_toxic_documents_are_found_with_their_passage(spark):
    rows = _comments(900, 1)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3] + [(1, None)], "doc_id long, toxic int")
    docs = documents(spark, [r[:2] for r in rows])
    found = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    unseen = [(found[i], text, toxic) for i, text, toxic in rows if i % 3 == 0]
    assert np.mean([(r.score >= 0.5) == bool(toxic) for r, _, toxic in unseen]) >= 0.98
    for r, text, toxic in unseen:
        if toxic:
            inside = {w for p in r.passages for w in text.split()[p.start:p.start + p.length]}
            assert inside & set(INSULTS)


def test_toxicity_of_odd_rows(spark, odd):
    docs = documents(spark, [r[:2] for r in _comments(60, 2)])
    labels = spark.createDataFrame([(r[0], r[2]) for r in _comments(60, 2)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = toxicity.score(odd, model).collect()
    assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert toxicity.score(odd.limit(0), model).count() == 0
    # Without any label nothing is known, but each document still has a score.
    blank = toxicity.score(odd, toxicity.fit(odd, labels.limit(0))).collect()
    assert len(blank) == len(ODD) and all(0 <= r.score <= 1 for r in blank)
