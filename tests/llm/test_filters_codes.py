"""URL filters, the audit of quality filters and vector codes against plain versions. All rows are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from tickflow.llm.filter_audit import audit_filters, failed_filters
from tickflow.llm.url_filters import ALLOWED_URLS, BLOCKED_URLS, Rules, judge_urls, learn_urls, split_url
from tickflow.llm.vector_codes import Codebooks, compress, with_label_error


def test_addresses_are_split_and_judged_by_the_longest_rule(spark):
    rules = Rules(allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])
    urls = {
        "http://A.Example.NET/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/x": ("example.net", "/EN/x", "net/", "block"),
        "x://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "https://m.example.com/de/#/en/": ("m.example.com", "/de/", "example.com/de/", "block"),
        "https://garden.org?u=://casino.net/": ("garden.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "https://best-casino.info/" + "é" * 5_000: ("best-casino.info", "/" + "é" * 5_000, None, "block"),
    }
    pages = spark.createDataFrame([*enumerate(urls), (0, next(iter(urls)))], "page_id long, url string").selectExpr("*", "'x' as rule")
    found = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, learn_urls()).collect()}
    assert found == {(i, *wanted) for i, wanted in enumerate(urls.values())}
    assert judge_urls(pages.where("false"), rules, learn_urls()).count() == 0


def test_classifier_knows_addresses_it_did_not_learn():
    lists = [(url, label) for label, urls in enumerate((ALLOWED_URLS, BLOCKED_URLS)) for url in urls.split()]
    random.Random(5).shuffle(lists)
    right = 0
    for fold in range(5):
        model = learn_urls(*[[u for i, (u, label) in enumerate(lists) if i % 5 != fold and label == kind] for kind in (1, 0)])
        for url, label in lists[fold::5]:
            host, path = split_url("://" + url)
            right += (model.score([host.rpartition(".")[0]], [path])[0] >= 0.5) == label
    assert right >= 0.8 * len(lists)
    assert learn_urls([], ["a.example/b"]).score(["a"], ["/b"])[0] < 0.5


def odd_docs(spark):
    pick = random.Random(1)
    rows = []
    for i in range(150):
        words = [pick.choice(["a", "B", "cc", "Dd"]) if i % 3 else f"w{pick.randrange(500)}" for _ in range(pick.choice([5, 198, 202, 260]))]
        text = "\x0b".join(words) + (" $" if i % 7 == 0 else "") + (" SHOUTING" * 5 if i % 11 == 0 else "")
        rows.append((i, text, ["en", None, "", "de"][i % 4]))
    rows += [(i + 1_000, rows[i % 5 if i % 2 else i][1], "fr") for i in range(60)]
    rows += [(2_000, None, "en"), (2_001, "", "en"), (2_002, " \t", None), (2_003, "é" * 50_000, "de"), rows[3]]
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 1_060, 2)] + [(4, 1, None), (None, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), rows, labels


def test_audit_equals_running_every_order(spark):
    docs, labels, rows, marks = odd_docs(spark)
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = {i for i, q, _ in marks if q == 1}, {i for i, _, t in marks if t == 1}
    failed = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": bool(set(text) & set("#$%&*|")),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "E": first[text] < i,
        }
        failed.append((i, lang or "", {name for name, fail in fails.items() if fail}))
    wanted = {}
    for part in {part for _, part, _ in failed}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(i, fails) for i, p, fails in failed if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [(i, fails) for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                unique = sum(fails == {name} for _, p, fails in failed if p == part)
                wanted[part, "".join(order), step] = [
                    len(left), len(out), sum(name in fails for _, fails in gone), unique, sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)
                ]
                gone += out
                removed_by[name] += len(out)
        for (p, order, step), row in wanted.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    found = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(failed_filters(docs, labels)).collect()}
    assert found == wanted
    assert audit_filters(failed_filters(docs.where("false"), labels)).count() == 0


def test_balls_give_the_nearest_entries():
    make = np.random.default_rng(3)
    parts = make.integers(-40, 40, (700, 4, 3))
    books = Codebooks(np.concatenate([make.integers(-40, 40, (4, 20, 3)), parts[:12].transpose(1, 0, 2), parts[:5].transpose(1, 0, 2)], 1))
    distances = ((parts[:, :, None] - books.entries[None]) ** 2).sum(3)
    for start in (np.zeros((700, 4), int), make.integers(0, 37, (700, 4))):
        codes, errors = books.assign(parts, start)
        assert (codes == distances.argmin(2)).all() and (errors == distances.min(2)).all()


def test_codes_equal_plain_rounds(spark):
    make = np.random.default_rng(8)
    vectors = make.normal(size=(300, 32)).astype("float32")
    vectors[40:60] = vectors[:20]
    rows = [(int(i), v.tolist(), None if i % 4 == 0 else int(i % 3)) for i, v in enumerate(vectors)]
    odd = [(-5, None, 1), (-4, [None] * 32, 1), (-3, [float("nan")] * 32, 1), (-2, [float("inf")] * 32, 1), (-1, [], 1), (None, [0.0] * 32, 1)]
    table = spark.createDataFrame([*rows[::-1], *odd], "vec_id long, embedding array<float>, label int").repartition(4)
    parts = np.floor(256 * vectors.astype(float)).astype(int).reshape(300, 16, 2)
    books = parts[:64].transpose(1, 0, 2).copy()
    nearest = lambda: ((parts[:, :, None] - books[None]) ** 2).sum(3)
    for _ in range(2):
        codes = nearest().argmin(2)
        for part in range(16):
            for entry in set(codes[:, part]):
                members = parts[codes[:, part] == entry, part]
                books[part, entry] = members.sum(0) // len(members)
    codes, errors = nearest().argmin(2), nearest().min(2).sum(1)
    coded, found = compress(table)
    assert (found.entries == books).all()
    kept = {r.vec_id: r for r in with_label_error(coded).collect()}
    assert sorted(kept) == list(range(300))
    for i, _, label in rows:
        assert kept[i].codes == codes[i].tolist() and kept[i].error == errors[i]
        assert kept[i].label_error == sum(e for e, (*_, other) in zip(errors, rows) if other == label)


def test_codes_of_small_and_uneven_tables(spark):
    schema = "vec_id long, embedding array<float>"
    coded, books = compress(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books.entries.size == 0
    coded, _ = compress(spark.createDataFrame([(1, [0.0] * 16), (1, [0.0] * 16), (2, [1.0] * 16)], schema))
    assert sorted(r.codes[0] for r in coded.collect()) == [0, 0, 2]
    with pytest.raises(ValueError):
        compress(spark.createDataFrame([(1, [0.5] * 15)], schema))
