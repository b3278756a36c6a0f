"""Groups of similar documents against comparing all pairs, on rows made up here."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from tidewater.llm import chosen_path
from tidewater.llm.queries import similar_documents


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def plain_groups(docs):
    """For each place in ``docs`` the smallest identifier that links lead to."""
    sets = [plain_set(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min((docs[j][0] for j in range(len(docs)) if group[j] == g and docs[j][0] is not None), default=None) for g in group]


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "É É é a b c a b c a b", "x\x1cy w\x0bv"])
def test_shingles(text):
    assert len(chosen_path.shingles(text)) == len(plain_set(text))


def test_similar_documents(spark, tmp_path):
    """A large group of near copies, chains of documents each like the next, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]

    def changed(text, n):
        text = list(text)
        for at in rng.sample(range(len(text)), n):
            text[at] = rng.choice(words)
        return text

    common, chain = rng.choices(words, k=150), rng.choices(words, k=100)
    texts = [changed(common, rng.randrange(2, 14)) for _ in range(150)] + [rng.choices(words, k=60) for _ in range(50)]
    for _ in range(30):
        chain = changed(chain, 4)
        texts.append(chain)
    rng.shuffle(texts)
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs += [(900, docs[3][1].upper()), (901, None), (902, ""), (903, "one"), (904, "One"), (905, "one one"), (906, " "),
             (907, "long " * 50_000), (908, "long long"), (None, docs[5][1]), (None, "only here"), (909, docs[3][1])]
    spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, row long, set_key string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (i, len(plain_set(t)), group if plain_set(t) else i) for (i, t), group in zip(docs, plain_groups(docs))
    ]
    found = similar_documents(spark, str(tmp_path)).collect()
    assert sorted(map(str, (tuple(r)[:3] for r in found))) == sorted(map(str, expected))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert similar_documents(spark, str(tmp_path)).count() == 0


def test_comparison_in_parts():
    """Each row names a partner if it has one, and no pair of different labels is lost."""
    rng = np.random.default_rng(1)
    bases = rng.integers(-(2**63), 2**63, 3)
    rows = pd.DataFrame({"part": np.sort(rng.integers(0, 12, 200)), "member": np.arange(200), "label": rng.integers(0, 5, 200)})
    for column in ("low", "high"):
        rows[column] = [int(bases[i % 3]) ^ int(rng.integers(0, 1 << int(rng.integers(1, 40)))) for i in range(200)]
    agreeing = {}
    for a in rows.itertuples():
        for b in rows.itertuples():
            differing = ((a.low ^ b.low) | (a.high ^ b.high)) & (1 << 64) - 1
            if a.member != b.member and a.part == b.part and 64 - differing.bit_count() >= chosen_path.AGREEING:
                agreeing[a.member, b.member] = min(chosen_path.LIKELY, 64 - differing.bit_count())
    found = {a: (b, n) for a, b, n in chosen_path.partners(rows).itertuples(index=False)}
    assert set(found) == {a for a, _ in agreeing}
    assert all(agreeing[a, b] == n == max(m for (x, _), m in agreeing.items() if x == a) for a, (b, n) in found.items())
    label = rows["label"].tolist()
    pairs = set(chosen_path.pairs_between(rows).itertuples(index=False, name=None))
    assert pairs == {(a, b) for a, b in agreeing if a < b and label[a] != label[b]}


def test_links_of_a_block():
    """One similar document is named for each other label."""
    texts = ["a b c d e f g h i j k", "a b c d e f g h i j k l", "a b c d e f g h i j", "x y", "a b c d e f g h i j k m"]
    rows = pd.DataFrame({"part": 1, "member": range(5), "label": [0, 1, 1, 2, 3], "asks": False,
                         "shingles": [chosen_path.shingles(t).tobytes() for t in texts]})
    both = pd.concat([rows, rows[:1].assign(asks=True)])
    assert list(chosen_path.links_between(both).itertuples(index=False, name=None)) == [(0, 1), (0, 4)]


def test_few_whole_sets_are_needed():
    """Only documents that may be similar to one with another label are looked at in full."""
    #                 asks, same label, similar, too large, other tokens, and one that asks in vain
    rows = pd.DataFrame({"part": 1, "node": 7, "member": range(6), "label": [0, 0, 1, 1, 1, 2], "asks": [True, *[False] * 4, True],
                         "set_size": [100, 100, 90, 200, 100, 10], "low": [5, 5, 4, 5, -1, 5], "high": [0, 0, 3, 0, 0, 0]})
    found = chosen_path.rows_to_compare(rows)
    assert sorted(found.itertuples(index=False, name=None)) == [(7, 0, True), (7, 2, False)]
