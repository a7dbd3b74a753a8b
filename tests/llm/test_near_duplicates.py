"""Near-duplicate groups against all pairwise similarities, on texts made up for the tests."""

import random
from collections import Counter

from quarry.llm.near_duplicates import group_near_duplicates


def runs(text):
    words = text.split()
    return Counter(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else Counter([tuple(words)] if words else [])


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(31)
    texts = []
    for family in range(30):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([8, 60, 400]))]
        texts.append(" ".join(base))
        for _ in range(9):
            edited = list(base)
            for _ in range(draw.randrange(len(base) // 40 + 2)):
                edited[draw.randrange(len(edited))] = f"new{draw.randrange(3000)}"
            texts.append(" ".join(edited + base[:draw.choice([0, 0, len(base) // 5, len(base) // 2])]))
    found = [runs(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(found):
        for j in range(i):
            both = (a & found[j]).total()
            if both >= 0.8 * (a.total() + found[j].total() - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.group_id for r in group_near_duplicates(df).collect()} == dict(enumerate(group))
    assert 60 < len(set(group)) < 250
