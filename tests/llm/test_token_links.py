import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.bpe import read_ranks
from quarry.llm.sparse import Rows, product_sizes, row_product
from quarry.llm.token_links import PAIR, Tokenizers, add_link_counts, aligned, link_tokens


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return [read_ranks(os.path.join(folder, f)) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def dense(m):
    out = np.zeros((len(m.starts) - 1, m.width), int)
    out[m.row_numbers(), m.columns] = 1
    return out


def test_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    for shape in ((6, 5, 7), (1, 9, 1), (4, 1, 3), (0, 3, 2)):
        a, b = ((rng.random(s) < 0.4).astype(int) for s in (shape[:2], shape[1:]))
        m, n = (Rows(np.concatenate([[0], np.cumsum(x.sum(1))]), np.nonzero(x)[1], x.shape[1]) for x in (a, b))
        assert (dense(row_product(m, n)) == (a @ b > 0)).all() and (dense(n.transposed()) == b.T).all()
        assert (product_sizes(m, n) == (a @ b).sum(1)).all()


def test_tokens_without_common_ends_form_one_group():
    found = aligned(np.array([2, 2, 2]), np.array([1, 2, 2, 1]))
    assert (dense(found.links) == [[1, 1, 0, 0], [0, 1, 1, 0], [0, 0, 1, 1]]).all()
    assert found.a_groups.width == 1


def plain(own, text):
    """Tokens, links and groups of one text, compared pair by pair."""
    (a, b), = own.encode([text or ""])
    spans = []
    for ids, table in ((a, own.a_bytes), (b, own.b_bytes)):
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends)))
    links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
        groups.append([[i for i, (_, e) in zip(ids, own_spans) if start < e <= end] for ids, own_spans in zip((a, b), spans)])
        start = end
    return a, b, links, groups


def test_links_and_counts_match_brute_force(spark, models):
    texts = [None, "", " ", "x", "The naïve café, 漢字 \U0001F600!", "same words here", "same words  here\n\n", "</s><|endoftext|>",
             "a▁b", "tab\tand\x00nul", "z" * 3000, "same words here"]
    own = Tokenizers(*models)
    assert own.encode(["a▁b"]) == [([], [])]  # B gives a space back
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pairs int").coalesce(3)
    columns = ["a_ids", "b_ids", "links", "group_links", "groups", "pairs", "times"]
    rows = {r.doc_id: r for r in link_tokens(docs, *models, columns).collect()}
    counts, pairs = Counter(), {}
    for i, t in enumerate(texts):
        a, b, links, groups = plain(own, t)
        r = rows[i]
        assert (r.a_ids, r.b_ids, [tuple(x) for x in r.links]) == (a, b, links)
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r.n_a, r.n_b, r.n_links, r.n_groups) == (len(a), len(b), len(links), len(groups))
        assert r.n_group_links == len(r.group_links) == sum(len(x) * len(y) for x, y in groups)
        pairs[i] = Counter((a[x], b[y]) for x, y in links)
        assert dict(zip(r.pairs, r.times)) == {x * PAIR + y: n for (x, y), n in pairs[i].items()}
        counts.update(pairs[i].keys())
    top = defaultdict(int)
    for (x, _), n in counts.items():
        top[x] = max(top[x], n)
    got = add_link_counts(link_tokens(docs, *models, ["pairs", "times"])).collect()
    assert {r.doc_id: (r.n_best, r.count_sum) for r in got} == {
        i: (sum(n for p, n in c.items() if counts[p] == top[p[0]]), sum(n * counts[p] for p, n in c.items())) for i, c in pairs.items()}


def test_no_documents_have_no_links(spark, no_docs, models):
    assert add_link_counts(link_tokens(no_docs, *models, ["pairs", "times"])).count() == 0
