import random

from clicklens.llm.components import components


def test_components_equal_a_plain_search(spark):
    draw = random.Random(6)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    links += [(9, 1), (9, 2), (8, 2), (8, 3)] + [(1000 + i, 1001 + i) for i in range(60)]
    group = {n: n for link in links for n in link}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(linked) and {r.id: r.component for r in got} == {n: group[n] for n in linked}
