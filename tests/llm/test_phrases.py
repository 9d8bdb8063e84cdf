"""Phrase counts and collocations against brute force, on made-up texts."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from pelage.llm.phrases import FILTER_BITS, PhraseTrie, _count_phrases, collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def test_trie_counts_and_spills():
    rng = random.Random(1)
    trie, wanted, found = PhraseTrie(burst=8, full=200), Counter(), Counter()

    def take(runs):
        for run in runs:
            assert [ids for ids, _ in run] == sorted(ids for ids, _ in run)
            assert len({ids[0] for ids, _ in run}) == 1
            found.update(dict(run))

    for _ in range(5000):
        ids = tuple(rng.choice([1, 1, 1, 2, 3, 4, 5]) for _ in range(rng.randint(1, 5)))
        wanted[ids] += 2
        trie.add(ids, 2)
        if trie.size > trie.full:
            take(trie.spill(100))
            assert trie.size <= 100
    take(trie.spill())
    assert found == wanted and trie.size == 0


def test_tasks_send_one_longer_phrase_a_word():
    rng = random.Random(3)
    text = " ".join(f"w{rng.randrange(500)}" for _ in range(40_000))
    batch = pa.record_batch({"lang": ["en"] * 6, "text": [text] * 6})
    any_phrase = SimpleNamespace(value=np.full(1 << (FILTER_BITS - 3), 255, np.uint8))
    sent = [phrase for out in _count_phrases(any_phrase, 5)(iter([batch] * 2)) for own in out["phrase"].to_pylist()
            for phrase in ([own] if isinstance(own, str) else own)]
    assert len(sent) == len(set(sent)) <= 1 + 500 + 40_000


def expected(rows, least, top):
    count, total = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(own)
            for n in range(1, 6):
                for i in range(len(own) - n + 1):
                    key = lang, tuple(own[i:i + n])
                    count[key] = count.get(key, 0) + 1
    often = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= least}
    covered = {(lang, p[i:j]) for (lang, p), a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) and a >= count[lang, p[i:j]]}
    out = {}
    for (lang, p), a in often.items():
        if (lang, p) not in covered:
            n = total[lang]
            score, _, left, right = min((1000 * a * n // (count[lang, p[:k]] * count[lang, p[k:]]), k,
                                         count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p)))
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right, n))
    return {(lang, rank, p.decode(), -a, left, right, n, -score) for lang, own in out.items()
            for rank, (score, a, p, left, right, n) in enumerate(sorted(own)[:top], 1)}


def test_collocations_match_brute_force(spark):
    rng = random.Random(7)
    word = ["a", "B", "b", "é", "É", "𝄞", "　", "x-y", "new york", "in the end of it", "q.", "z\n", "t\tu"]
    texts = [" ".join(rng.choices(word, k=rng.randint(0, 60))) for _ in range(300)]
    rows = [(i, t, rng.choice(["en", "en", "en", None, "und", "de"]), "clash", "clash") for i, t in enumerate(texts)]
    rows += [(7, None, "en", "", ""), (7, "", None, "", ""), (8, " \t..", "fr", "", "")] + rows[:40]
    rows.append((9, "to be or not " * 100_000, "long", "", ""))
    wanted = expected(rows, 20, 30)
    found = collocations(spark.createDataFrame(rows, SCHEMA), min_count=20, top=30).collect()
    assert len(wanted) > 80 and {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_collocations_of_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
