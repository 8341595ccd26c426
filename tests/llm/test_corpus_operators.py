"""Corpus operators against brute force, exact laws or held-out accuracy, with odd rows throughout.

All texts, pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from salesmart.llm import (
    decontamination,
    html_text,
    mixing,
    quality_classifier,
    quality_rules,
    secrets,
    sharding,
    simhash_dedup,
    substring_dedup,
)

# ``row``, ``key``, ``order`` and ``component`` clash with names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, key string, order int, component int"


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, ids=None, sources=None):
    rows = [
        (ids[i] if ids else i, t, "en", sources[i] if sources else "s", len(t or ""), i, "k", i, 0)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", "   \n ", "one", "one", "word " * 5000, "\u00e9t\u00e9 \U0001f600 caf\u00e9", prose(1, 9000), prose(2, 80), prose(2, 80)]


@pytest.fixture(scope="module")
def odd(spark):
    """NULL, empty, blank, tiny, very long and repeated texts; a repeated and a NULL id."""
    return documents(spark, ODD_TEXTS, ids=[0, 1, 2, 3, 3, 5, None, 7, 8, 9]).cache()


def fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    pieces = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark, odd):
    long_text = prose(5, 2500)
    near = [long_text.replace(f" {w} ", " changed ", 1) for w in long_text.split()[100:130]]
    docs = odd.union(documents(spark, [long_text, *near], ids=list(range(100, 101 + len(near)))))
    rows = [(r["doc_id"], fingerprint(r["text"])) for r in docs.collect()]
    groups = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 2 and groups[i] != groups[j]:
                old = groups[i]
                groups = [groups[j] if g == old else g for g in groups]
    smallest = {}
    for (doc_id, _), g in zip(rows, groups):
        if doc_id is not None:
            smallest[g] = min(doc_id, smallest.get(g, doc_id))
    want = Counter((d, f - (1 << 64) if f >> 63 else f, smallest.get(g)) for (d, f), g in zip(rows, groups))
    got = Counter(tuple(r) for r in simhash_dedup.near_duplicate_groups(docs).collect())
    assert got == want
    assert max(Counter(groups).values()) > 5
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(groups))


@pytest.mark.parametrize("bits", [2, 4])
def test_every_near_pair_agrees_under_a_mask(bits):
    masks = simhash_dedup.covering_masks(bits)
    draw = random.Random(bits)
    for _ in range(3000):
        differing = sum(1 << b for b in draw.sample(range(64), bits))
        assert any(differing & (m & (1 << 64) - 1) == 0 for m in masks)


def test_repeats_match_brute_force(spark, odd):
    shared = prose(11, 60)
    texts = [f"{prose(20 + i, 50)} {shared} {prose(60 + i, 40)}" for i in range(4)]
    texts += [f"{prose(90, 20)} {' '.join(shared.split()[:34])}", " ".join(["a b c"] * 40), prose(91, 35)]
    docs = odd.union(documents(spark, texts, ids=list(range(50, 50 + len(texts)))))
    rows = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.collect()]
    times = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for _, w in rows:
        gone = set()
        for i in range(len(w) - 34):
            if times[tuple(w[i : i + 35])] > 1:
                gone |= set(range(i, i + 35))
        want.append(" ".join(x.decode() for i, x in enumerate(w) if i not in gone))
    cleaned = substring_dedup.remove_repeats(docs)
    assert cleaned.columns == docs.columns
    assert sorted(r["text"] for r in cleaned.collect()) == sorted(want)


def test_secrets_match_plain_expressions(spark, odd):
    texts = [
        "api_key = 'abcdef123456' and PassWord: short",
        "AKIA" + "A1B2" * 5 + " AKIASHORT",
        "x" + "0123456789abcdef" * 2,
        "\u00e9\u00e9 token=AKIA" + "Z9" * 10,
        "-----BEGIN RSA PRIVATE KEY-----",
        "to\u212aen=abcdefgh pa\u017f\u017fword=abcdefgh",
    ]
    found = secrets.find_secrets(odd.union(documents(spark, texts)))
    for r in found.collect():
        want = []
        for order, (kind, expression, group, least) in enumerate(secrets.RULES):
            for m in re.finditer(expression, r["text"] or "", re.ASCII):
                if len(m[group]) >= least:
                    want.append((m.start(), order, kind, m.end()))
        assert [(s["start"], s["kind"], s["end"]) for s in r["secrets"]] == [(a, k, e) for a, _, k, e in sorted(want)]
    assert found.where(F.size("secrets") > 0).count() == 5


def test_trigram_queries_never_miss_a_match():
    assert secrets.trigram_query("[0-9a-f]+") == []
    for expression, match in [("ab(cd|ef)+gh", "abcdefgh"), ("(?i)X?yzw[0-9]*end", "YZW12END"), ("a|bcd", "a"), ("(abc)?def", "def")]:
        assert re.search(expression, match)
        for any_of in secrets.trigram_query(expression):
            assert any(all(t in match.lower() for t in all_of) for all_of in any_of)


def test_shards_are_even_whole_and_gapless(spark, odd):
    docs = odd.union(documents(spark, [prose(200 + i, 20 + i % 90) for i in range(1500)] + ["copy of one text"] * 300))
    out = sharding.with_slots(sharding.with_shards(docs, 7)).collect()
    assert len(out) == docs.count()
    load, slots, homes = Counter(), {}, {}
    for r in out:
        load[r["shard"]] += len((r["text"] or "").encode()) + 8
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(r["text"] or "", set()).add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(load.values()) - min(load.values()) < 200
    assert sharding.with_slots(sharding.with_shards(docs.limit(0))).count() == 0


def test_equal_groups_are_dealt_as_one_by_one():
    draw = random.Random(2)
    for shards in (1, 3, 24):
        sizes = Counter({draw.randrange(1, 60): draw.randrange(1, 900) for _ in range(30)}) + Counter({90_000: 1, 7_000: 5})
        heap = [(0, shard) for shard in range(shards)]
        loads = [0] * shards
        for size in sorted(sizes, reverse=True):
            dealt = sharding.deal_equal(heap, size, sizes[size])
            assert sum(dealt) == sizes[size]
            for _ in range(sizes[size]):
                loads[loads.index(min(loads))] += size
            assert sorted(load for load, _ in heap) == sorted(loads)


def test_mixing_reaches_target_weights_and_repeats_itself(spark, odd):
    texts = [prose(i, 30) for i in range(3000)]
    docs = documents(spark, texts, sources=["big" if i % 10 else "small" for i in range(3000)])
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    sizes = {r["source"]: r["size"] for r in mixing.source_sizes(mixed).collect()}
    assert 1.8 < sizes["small"] / sizes["big"] < 2.2
    total = sum(len(t) for t in texts)
    assert 0.9 < sum(sizes.values()) / total < 1.1
    rows = lambda df: [tuple(r) for r in df.collect()]
    assert sorted(rows(mixed), key=str) == sorted(rows(mixing.mix_sources(docs.repartition(5), weights)), key=str)
    # The number of copies follows the Poisson distribution: variance equals mean.
    copies = Counter(r["doc_id"] for r in mixed.where("source = 'small'").collect())
    counts = [copies.get(i, 0) for i in range(0, 3000, 10)]
    mean = sum(counts) / len(counts)
    assert 0.7 < sum((c - mean) ** 2 for c in counts) / len(counts) / mean < 1.3
    plain = mixing.mix_sources(odd, mixing.smoothed_weights(mixing.source_sizes(odd)))
    assert plain.columns == odd.columns


def test_contamination_matches_brute_force(spark, odd):
    items = [prose(300 + i, 20 + i) for i in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    one_changed = items[25].split()
    one_changed[0] = "other"
    texts = [f"{prose(1, 40)} {items[3].upper()}, {prose(2, 30)}", items[7], " ".join(one_changed), " ".join(items[9].split()[:12]), prose(3, 500)]
    docs = odd.union(documents(spark, texts, ids=[100, 101, 102, 103, 104]))
    key = decontamination.text_key()
    found = decontamination.benchmark_matches(docs, benchmark)
    ids = docs.select("doc_id", key.alias("text_key")).join(found, "text_key")
    assert {(r["doc_id"], r["item_id"], r["start"]) for r in ids.collect()} == {(100, 3, 40), (101, 7, 0), (102, 25, 0)}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() - 3


def test_short_items_are_found_word_for_word(spark, odd):
    benchmark = spark.createDataFrame([(1, "Zebra, yes!"), (2, "zebra"), (3, "yes zebra no"), (4, "..."), (5, "a b c d")], "item_id long, text string")
    docs = odd.union(documents(spark, ["so: ZEBRA yes zebra yes", "a b c, d", "a b c"], ids=[100, 101, 102]))
    found = docs.select("doc_id", decontamination.text_key().alias("text_key")).join(decontamination.benchmark_matches(docs, benchmark), "text_key")
    assert {(r["doc_id"], r["item_id"], r["start"], r["similarity"]) for r in found.collect()} == {(100, 1, 1, 1.0), (100, 2, 1, 1.0), (101, 5, 0, 1.0)}


def test_contamination_finds_every_passage_with_one_word_changed(spark):
    items = [prose(5000 + i, 49) for i in range(200)]
    # 40 of 45 shingles are left: a similarity of exactly 0.8.
    texts = [" ".join([*words[:24], "changed", *words[25:]]) for words in map(str.split, items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, texts), benchmark)
    assert sorted(r["item_id"] for r in found.collect()) == list(range(200))


def statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    times = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {k for i in range(len(words) - 4) if times[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_and_rules(spark, odd):
    texts = [prose(400 + i, 40) if i % 4 else "*** ".join(prose(400 + i, 40).split()) for i in range(400)]
    docs = odd.union(documents(spark, [*texts, "a\nb\n a\na\n\n\nb"], ids=list(range(1000, 1401))))
    labels = spark.createDataFrame([(1000 + i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (1001, None)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r[n] for n in names) for r in judged) == Counter(statistics(r["text"]) for r in docs.collect())
    unseen = [r for r in judged if r["doc_id"] and 1200 <= r["doc_id"] < 1400]
    assert all(r["kept"] == (r["doc_id"] % 4 > 0) for r in unseen)
    unlabelled = quality_rules.judge_quality(docs, labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_classifier_judges_unseen_documents(spark, odd):
    texts = [prose(700 + i, 60) + (" dreadfulword" if i % 5 == 0 else "") for i in range(900)]
    docs = odd.union(documents(spark, texts, ids=list(range(2000, 2900))))
    labels = spark.createDataFrame([(2000 + i, 1, int(i % 5 == 0)) for i in range(450)], "doc_id long, quality int, toxic int")
    kept = quality_classifier.keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    right = sum((2000 + i in ids) == (i % 5 > 0) for i in range(450, 900))
    assert right >= 440
    assert quality_classifier.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_classifier_knows_unseen_forms_of_a_word(spark):
    texts = [prose(900 + i, 60) + (f" dreadful{i}" if i % 5 == 0 else "") for i in range(900)]
    docs = documents(spark, texts, ids=list(range(900)))
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(450)], "doc_id long, quality int, toxic int")
    ids = {r["doc_id"] for r in quality_classifier.keep_good(docs, labels).collect()}
    assert sum((i in ids) == (i % 5 > 0) for i in range(450, 900)) >= 440


def test_pages_give_the_article_alone(spark):
    page = (
        '<html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header><nav><a href="/">Home</a></nav>'
        '<div class="cookie-notice">We use cookies</div><div class="post p{0}"><h1>Title {0}</h1><p>First&nbsp;part  &amp; more<p>Second'
        ' <b>bold</b> part {0} with rather more text than anything around it.</p><div class="share">Share</div></div>'
        '<aside>Side</aside><form>Mail <input></form><div id="comments"><p>A very long reader comment {1}</p></div>'
        "<footer>Foot</footer><script>var x = '<p>no</p>';</script></body></html>"
    )
    rows = [(i, f"https://news.example.org/{i}", page.format(i, "again and again " * 40), 1) for i in range(5)]
    rows += [(5, None, None, 1), (6, "not a url", "", 1), (7, "https://other.example.org/", "plain <b>words</b>", 1), (7, "x://y", "<p>cut <a", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, row int")
    out = html_text.extract_main_text(pages).orderBy("page_id", "url").collect()
    for i in range(5):
        assert out[i]["text"] == f"Title {i}\nFirst part & more\nSecond bold part {i} with rather more text than anything around it."
    assert [r["text"] for r in out[5:8]] == ["", "", "plain words"]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_headline_and_lead_stay_with_the_body():
    body = "A long text of the body. " * 40
    page = f"<body><div>Top</div><article><h1>Title</h1><p>Lead</p><div class='body'><p>{body}</p></div></article></body>"
    path, _ = html_text.best_path(page)
    assert html_text.main_text(page, path) == f"Title\nLead\n{body.strip()}"


def test_sections_named_by_their_titles_stay_in_the_article():
    page = (
        "<body><article class='post category-notice'><h2 id='related-work'>Related work</h2><p>One</p>"
        "<section id='search-results'><p>Two</p></section><section id='notice-period'><p>Three</p></section>"
        "<div class='share-buttons'>Share</div><div class='related'>More</div></article><div id='search-box'>Find</div></body>"
    )
    assert html_text.main_text(page, None) == "Related work\nOne\nTwo\nThree"


ARTICLE = "<h1>Title</h1><p>The first part of the story, which is long enough to outweigh a few words around it, as stories mostly are.</p><p>Its second part.</p>"
STORY = "Title\nThe first part of the story, which is long enough to outweigh a few words around it, as stories mostly are.\nIts second part."


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>t</title><meta charset='utf-8'><body><article>{ARTICLE}</article></body>",
        f"<head><title>t</title><article>{ARTICLE}</article>",
        f"<body><div class='layout with-sidebar'><article>{ARTICLE}</article><div class='sidebar'>Side</div></div></body>",
        f"<body><div class='layout with-sidebar'><div class='text'>{ARTICLE}</div><div class='sidebar'>Side</div></div></body>",
        f"<html class='cookie-ok'><body class='no-ads'><article>{ARTICLE}</article></body></html>",
        f"<body><form action='/'><nav>Home</nav><article>{ARTICLE}</article></form></body>",
        f"<body><form action='/'><nav>Home</nav><div class='text'>{ARTICLE}</div></form><form>Your mail</form></body>",
        f"<body><div class='top'>{ARTICLE[:14]}</div><div class='text'>{ARTICLE[14:]}</div><div class='end'>Fin</div></body>",
        f"<body><div class='main-wrapper'><header>Site</header><article>{ARTICLE}</article></div></body>",
        f"<body><article>{ARTICLE}<article><p>A comment on it.</p></article></article></body>",
        f"<body><main>{ARTICLE}</main><div class='comments'><article>{'A long comment. ' * 30}</article></div></body>",
    ],
)
def test_common_kinds_of_page_give_the_article_alone(page):
    assert html_text.main_text(page, html_text.best_path(page)[0]) == STORY


def test_sources_without_text_stay_in_the_mix(spark):
    docs = documents(spark, [None if i % 2 else prose(i, 20) for i in range(400)], sources=["empty" if i % 2 else "full" for i in range(400)])
    mixed = mixing.mix_sources(docs, mixing.smoothed_weights(mixing.source_sizes(docs)))
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert 150 < counts["empty"] < 250 and 150 < counts["full"] < 250
