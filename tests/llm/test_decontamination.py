import random

import numpy as np

from tally.llm import decontamination
from tally.llm.decontamination import benchmark_overlap, index_items, tiled_words


def _greedy(item, text, least=3):
    """Tiling word by word: mark the longest free match until none is left."""
    free_i, free_t, marked = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_i[i + n] and free_t[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return marked
        free_i[i : i + n] = free_t[j : j + n] = [False] * n
        marked += n


def test_tiling_matches_word_by_word_search():
    random.seed(4)
    for _ in range(60):
        item, text = (random.choices("abcd", k=random.randrange(3, 30)) for _ in range(2))
        tiles = index_items([0, 1], [" ".join(item), " ".join(text)]).tiles
        assert tiled_words(*tiles) == _greedy(item, text)


def test_finds_passages_in_any_order(spark, monkeypatch):
    random.seed(1)
    words = [f"w{random.randrange(10**6)}" for _ in range(400)]
    item = words[:40]
    texts = {
        0: None, 1: "", 2: " ".join(words[50:]), 3: " ".join(words[60:200] + item + words[200:]).upper(),
        4: " ".join([*item[20:], "x", *item[:20]]), 5: " ".join(item[:20] + words[90:]), 6: ", ".join(item),
    }
    docs = spark.createDataFrame([(k, t, 9) for k, t in texts.items()], "doc_id bigint, text string, item_id int")
    schema = "item_id bigint, text string"
    items = spark.createDataFrame([(5, " ".join(item)), (6, "w1 w2"), (7, None), (8, " ".join(words[300:330]))], schema)
    for size in (1 << 20, 10):
        monkeypatch.setattr(decontamination, "BLOCK_ITEM_BYTES", size)
        got = {r.doc_id: r for r in benchmark_overlap(docs, items.filter("item_id < 8")).collect()}
        assert len(got) == 7 and {k for k, r in got.items() if r.contaminated} == {3, 4, 6}
        assert got[5].item_id == 5 and got[5].coverage == 0.5 and got[2].item_id is None
    assert not benchmark_overlap(docs, items.limit(0)).filter("contaminated").count()
    assert benchmark_overlap(docs.limit(0), items).count() == 0


def test_best_item_equals_a_tiling_of_every_candidate():
    random.seed(9)
    for _ in range(200):
        *texts, text = (" ".join(random.choices("abcde", k=random.randrange(3, 25))) for _ in range(9))
        items, tiles = index_items(list(range(8)), texts), index_items([0], [text]).tiles[0]
        shares = [tiled_words(t, tiles) / n for t, n in zip(items.tiles, items.words)]
        best, share = decontamination._best_item(items, np.arange(8), tiles)
        assert share == max(shares) and (best == shares.index(share) or share == 0)


def test_phrase_that_all_items_share_costs_one_tiling(monkeypatch):
    n, tilings = 2000, []
    items = index_items(list(range(n)), [f"which of the following is {' '.join(f'w{n * k + i}' for i in range(30))}" for k in range(n)])
    text = index_items([0], ["so which of the following is " + "another matter " * 20]).tiles[0]
    monkeypatch.setattr(decontamination, "tiled_words", lambda *windows: tilings.append(1) or tiled_words(*windows))
    assert decontamination._best_item(items, np.arange(n), text) == (0, 5 / 35)
    assert len(tilings) == 1
