"""The text operators against plain versions, on small made-up rows that include odd ones."""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from fathom.llm import bpe, chat, decontamination, exact_dedup, html_text, licenses, near_dedup, sharding, toxicity, url_filter

SCHEMA = "doc_id long, text string, fingerprint string, keep_id int, row long"  # the last three names clash


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0, 0) for i, t in texts], SCHEMA)


def _prose(rnd, n):
    return " ".join(rnd.choice("alpha beta gamma delta river stone cloud lamp tree road night song".split()) + str(rnd.randint(0, 40))
                    for _ in range(n))


def test_exact_duplicates(spark):
    rows = [(1, "a"), (5, "a"), (5, "a"), (2, None), (3, ""), (4, "A"), (None, "a"), (9, "long " * 20_000)]
    got = exact_dedup.exact_duplicates(_docs(spark, rows)).collect()
    assert len(got) == len(rows) and sum(r["kept"] for r in got) == 4
    by_text = {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in got}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert by_text == {sha("a"): (5, 4), sha(""): (3, 2), sha("A"): (4, 1), sha("long " * 20_000): (9, 1)}
    assert exact_dedup.exact_duplicates(_docs(spark, [])).count() == 0


def test_cuckoo_index_grows_finds_and_deletes():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    index = exact_dedup.CuckooIndex(capacity=16)
    for part in np.split(keys[:4000], 8):
        assert (index.find(part) == -1).all()
        index.insert(part)
    assert (index.find(keys[:4000]) == np.arange(4000)).all() and (index.find(keys[4000:]) == -1).all()
    index.delete(np.arange(0, 4000, 2))
    assert (index.find(keys[:4000:2]) == -1).all() and (index.find(keys[1:4000:2]) >= 0).all()


def test_near_duplicates_find_every_link(spark):
    rnd = random.Random(3)
    base = [_prose(rnd, 60) for _ in range(8)]
    texts = [b if k == 0 else b.replace(b.split()[k], "changed", 1) for b in base for k in range(6)] + [None, "", "one", "one"]
    rows = list(enumerate(texts))
    prints = [near_dedup.simhash((t or "").encode()) & (2**64 - 1) for t in texts]
    group = list(range(len(texts)))
    for _ in rows:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_dedup.near_duplicates(_docs(spark, rows)).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_toxicity_learns_a_pair_of_terms():
    rnd, texts, labels = random.Random(5), [], []
    for _ in range(1500):  # an insult alone or a group alone is harmless in these made-up texts
        insult, group = rnd.random() < 0.5, rnd.random() < 0.5
        texts.append(_prose(rnd, 8) + " fools" * insult + " martians" * group)
        labels.append(float(insult and group))
    owner, term = toxicity.hashed_terms(pa.array(texts))
    wanted = np.unique(toxicity.hashed_terms(pa.array(["fools martians alpha1"]))[1])
    known = np.isin(term, wanted)
    model = toxicity.fit(*toxicity.dealt(np.searchsorted(owner[known], np.arange(1501)), term[known]), np.array(labels, np.float32))
    scores = model.scores(4, *toxicity.hashed_terms(pa.array(["fools", "MARTIANS!", "fools, martians", ""]), model.terms))
    assert (scores >= 0.5).tolist() == [False, False, True, False]


def test_toxicity_learns_a_pair_of_terms_that_say_nothing_alone(spark):
    rnd = random.Random(6)

    def made_up(n):  # thousands of invented words; either of two words is harmful without the other
        texts, labels = [], []
        for _ in range(n):
            one, other = rnd.random() < 0.5, rnd.random() < 0.5
            noise = " ".join("".join(rnd.choices("abcdefghijklmnop", k=3)) for _ in range(25))
            texts.append(noise + " fools" * one + " martians" * other)
            labels.append(int(one != other))
        return texts, labels

    texts, labels = made_up(3000)
    model = toxicity.train(_docs(spark, list(enumerate(texts))),
                           spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int"))
    texts, labels = made_up(500)
    scores = model.scores(500, *toxicity.hashed_terms(pa.array(texts)))
    assert np.mean((scores >= 0.5) == np.array(labels)) > 0.85


def test_toxicity_sample_is_bounded(spark):
    docs = _docs(spark, [(1, f"copy {i} of the id") for i in range(500)] + [(2, None), (3, "x " * 50_000), (None, "no id"), (4, "")])
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 1), (4, None), (None, 1), (5, 1)], "doc_id long, toxic int")
    rows = toxicity.training_terms(docs, labels).select("toxic", "terms").collect()
    assert sorted((r["toxic"], len(r["terms"])) for r in rows)[:2] == [(0, 0), (1, 1)] and len(rows) == 3
    assert toxicity.training_terms(docs, labels, training_rows=2).count() <= 2
    assert toxicity.training_terms(docs, labels, training_terms=1).count() < 3
    for none in (toxicity.train(docs.limit(0), labels), toxicity.train(docs, labels.limit(0))):
        assert [r["predicted"] for r in toxicity.toxicity_scores(docs.limit(3), none).collect()] == [0, 0, 0]


def test_contaminated_texts(spark):
    rnd = random.Random(7)
    items = [(i, _prose(rnd, 30)) for i in range(5)] + [(7, ""), (8, None), (None, "no id")]
    long = _prose(rnd, 5000)
    part = " ".join(items[2][1].split()[:15])
    docs = [(1, long + " " + items[0][1].upper() + " " + long), (2, long), (3, part), (4, None), (5, ""), (6, items[1][1])]
    got = decontamination.contaminated(_docs(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(1, 0), (6, 1)]


@pytest.fixture()
def repacked(spark, tmp_out):
    """Documents in many files, and a switch that packs the files into other partitions from then on."""
    rnd = random.Random(21)
    texts = [_prose(rnd, 40) for _ in range(24)]
    texts[5], texts[17] = texts[2], texts[11] + " end"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12, "doc_id").write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(1, texts[8])], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield tmp_out, lambda: spark.conf.set(name, "1k")
    spark.conf.set(name, before)
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize("stage, dropped", [("drop_copies", 2), ("drop_near_copies", 5), ("drop_leaks", 8)])
def test_stages_drop_the_right_rows_when_partitions_change(spark, repacked, stage, dropped):
    data_dir, repack = repacked
    kept = getattr(corpus_pipeline, stage)(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
    repack()
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert dropped not in ids and len(ids) >= 22 and {0, 1, 3, 4, 6, 7} <= ids


def test_leaks_are_found_when_partitions_change(spark, repacked):
    data_dir, repack = repacked
    leaks = decontamination.benchmark_leaks(spark, data_dir)
    repack()
    assert [(r["doc_id"], r["item_id"]) for r in leaks.collect()] == [(8, 1)]


def test_short_items_and_items_that_share_an_id(spark):
    rnd = random.Random(8)
    first, second, long = _prose(rnd, 20), _prose(rnd, 20), _prose(rnd, 300)
    items = spark.createDataFrame([(1, "Blue whale?"), (2, first), (2, second), (3, "whale sings now")], "item_id long, text string")
    docs = [(1, f"{long} a blue whale sings {long}"), (2, f"{long} {second}"), (3, "blue whale"), (4, "whale blue"), (5, "whale")]
    got = decontamination.contaminated(_docs(spark, docs), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in got) == [(1, 1, 1.0), (2, 2, 1.0), (3, 1, 1.0)]


def test_shards_are_even_and_keep_copies_together(spark):
    rnd = random.Random(9)
    texts = [_prose(rnd, rnd.randint(1, 60)) for _ in range(600)]
    rows = list(enumerate(texts + texts[:100] + [None, ""]))
    got = sharding.shard(_docs(spark, rows), shards=3).collect()
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(3)]
    assert len(got) == len(rows) and max(sizes) - min(sizes) < 0.05 * sum(sizes)
    for s in range(3):
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))
    shard_of = {r["doc_id"]: r["shard"] for r in got}
    assert all(shard_of[i] == shard_of[600 + i] for i in range(100))
    assert sharding.shard(_docs(spark, [])).count() == 0


def test_reply_tree_branches_and_escaping(spark):
    rows = [(1, 1, None, "user", r"### a </turn> \h", 0.0), (1, 2, 1, "assistant", "####", 1.0), (1, 3, 1, "assistant", "worse", 0.0),
            (1, 4, 2, None, None, 1.0), (2, 1, 2, "user", "loop", 0.0), (2, 2, 1, "user", "loop", 0.0), (3, 1, 99, "user", "orphan", 0.0)]
    messages = spark.createDataFrame(rows, "conv_id long, message long, parent long, role string, text string, score double")
    out = chat.format_branches(messages)
    got = {r["conv_id"]: r for r in out.select("conv_id", "leaf", chat.read_turns(out["formatted"]).alias("turns"),
                                               chat.learned_text(out["formatted"], out["loss_spans"]).alias("learned")).collect()}
    assert set(got) == {1, 3} and got[1]["leaf"] == 4 and got[1]["learned"] == "####"
    assert [tuple(t) for t in got[1]["turns"]] == [("user", r"### a </turn> \h"), ("assistant", "####"), ("", "")]


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    rows = [(None, 1, "user", "made-up question"), (None, 2, "assistant", "made-up answer"), (4, 1, "user", "made-up")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.formatted_conversations(turns).collect()}
    assert got == {None: (2, 14), 4: (1, 0)}


def test_page_blocks():
    page = "<head><title>t</title></head><body><nav><a>x</a></nav><p>a&amp;b <b>c</b>d<br>e<script>no</script><!-- open"
    assert [b.text for b in html_text.blocks(page)] == ["x", "a&b cd", "e"]
    assert html_text.blocks("") == []


def _made_up_pages(container, comment=""):
    """Pages of invented words and the texts of their articles."""
    rnd, pages = random.Random(31), []
    for i in range(60):
        paragraphs = [_prose(rnd, rnd.randint(8, 40)) for _ in range(rnd.randint(2, 6))]
        menu = "".join(f"<li><a href=/{k}>{_prose(rnd, 1)}</a></li>" for k in range(5))
        pages.append((i, "u", f"<body><nav><ul>{menu}</ul></nav><{container}>" + "".join(f"<p>{p}</p>" for p in paragraphs)
                      + f"</{container}><footer>{_prose(rnd, 6)}</footer>{comment}</body>", " ".join(paragraphs)))
    return pages


@pytest.mark.parametrize("container, comment", [("article", ""), ("div", ""), ("article", f"<!--{'x' * 60_000}-->")])
def test_main_text_is_learnt_from_any_crawl(spark, container, comment):
    rows = _made_up_pages(container, comment)
    odd = [(60, None, None, ""), (61, "u", "", ""), (0, "u", rows[0][2], rows[0][3])]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string, html string, text string")
    got = html_text.extract_main_text(pages, html_text.train(pages)).collect()
    expected = sorted((i, t) for i, _, _, t in rows + odd)
    assert len(got) == len(expected)
    assert sum(a == (b["page_id"], b["text"]) for a, b in zip(expected, sorted(got, key=lambda r: (r["page_id"], r["text"])))) >= 60
    assert html_text.extract_main_text(pages.limit(0), html_text.train(pages.limit(0))).count() == 0


def test_long_pages_are_read_whole_and_in_pieces():
    page = [html_text.Block(("<body>", "<p>"), f"word{i}") for i in range(9000)]
    model = html_text.BlockLabeller.new(np.random.default_rng(1))
    together = html_text._vectors(page) @ np.concatenate([model.params[0], model.params[3]], axis=1)
    assert np.allclose(model._gates(page), together, atol=1e-5)
    model.params[7][:] = 100  # every block counts
    assert model.main_text(["".join(f"<p>{b.text}</p>" for b in page)]) == [" ".join(b.text for b in page)]
    assert len(html_text._excerpt(page)) == html_text.TRAINING_BLOCKS


def test_url_rules(spark):
    urls = ["http://A.net/x", "http://www.example.net/en/1", "http://example.org/fr/2", "http://net", None, "no scheme", "http://b.com/q?z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.net", "/x", "net/", "block") and got[1][2:] == ("example.net/en/", "allow")
    assert got[2][2:] == ("org/fr/", "allow") and got[3][:3] == ("net", "", None) and got[4][:3] == got[5][:3] == ("", "", None)


def test_mined_url_rules_match_every_combination_tried(spark):
    rnd = random.Random(12)
    rows = [(i, sorted(rnd.sample("abcdef", rnd.randint(0, 4))) + ["y", "z"] * (i % 3 == 0)) for i in range(120)]
    verdict = lambda tokens: "block" if ({"a", "b"} <= set(tokens)) != (rnd.random() < 0.05) else "allow"
    examples = [(i, t, verdict(t)) for i, t in rows]
    expected = {}
    for i, tokens in rows:
        tried = []
        for n in range(1, len(tokens) + 1):
            for part in itertools.combinations(tokens, n):
                given = [v for _, t, v in examples if set(part) <= set(t)]
                tried += [(-given.count(v) / len(given), -given.count(v), v) for v in ("allow", "block")
                          if given.count(v) >= 0.05 * 120 and given.count(v) >= 0.8 * len(given)]
        if tried:
            expected[i] = min(tried)[2]
    mined = url_filter.mine_rules(spark.createDataFrame(examples, "row long, tokens array<string>, verdict string"), 0.05, 0.8)
    urls = spark.createDataFrame(rows, "row long, tokens array<string>")
    assert {r["row"]: r["mined"] for r in url_filter.mined_verdicts(urls, *mined).collect()} == expected


def test_long_paths_that_many_pages_share(spark):
    path = "-".join(f"word{chr(97 + i)}" for i in range(25))
    urls = [f"http://{host}/{path}/{i}" for i in range(500) for host in ("a.net", "www.example.net/en")] + ["http://b.com/" + path, None]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "page_id long, url string, row string, tokens string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls) and got[0] == "block" and got[1] == got[1000] == got[1001] == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_tokens_match_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    mine, library = bpe.WordTokenizer(path), tokenizers.Tokenizer.from_file(path)
    mine.learn(["the", "river", "rivers"])
    rnd = random.Random(1)
    texts = ["", "The rivers' <|endoftext|> don't", "=" * 300 + "ab" * 200]
    texts += ["".join(rnd.choice("abcé ßΣ'stvre<|>0²½!=\t\n  漢🙂É́") for _ in range(60)) for _ in range(500)]
    ids = mine.encode(pa.array(texts))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ids.to_pylist() == expected
    assert mine.decode(ids).to_pylist() == [library.decode(e, skip_special_tokens=False) for e in expected]


def test_license_phrases_and_notices(spark):
    notice = next(iter(licenses.NOTICES)).replace("associated", "all associated")  # one word more than the template
    rows = [(1, "The MIT-License, mit license."), (2, None), (3, "mit"), (4, "GNU General Public License"), (5, "See: " + notice)]
    got = {r["doc_id"]: tuple(r)[1:7] for r in licenses.scan_licenses(_docs(spark, rows)).collect()}
    assert got[1] == (5, 2, 1, 3, "mit", "mit") and got[2] == (0, 0, None, None, "", "") and got[3] == (1, 0, None, None, "", "")
    assert got[4] == (4, 1, 1, 1, "gpl", "gpl") and got[5][1:] == (0, None, None, "", "mit")


def test_license_notices_count_each_place_once_and_in_order(spark):
    rows = [(1, "licensed under mit or licensed under apache"), (2, "licensed under the cc by"), (3, "cc by licensed under")]
    got = {r["doc_id"]: (r["labels"], round(r["score"], 2)) for r in licenses.scan_licenses(_docs(spark, rows)).collect()}
    assert got == {1: ("", 0.0), 2: ("cc-by", 0.67), 3: ("", 0.0)}


def test_short_notices_need_the_name_of_the_licence(spark):
    rows = [(1, "this work is licensed under a proprietary agreement"), (2, "licensed under cc zero"), (2, "licensed under cc zero"),
            (None, "mit license"), (None, "mit license"), (3, "licensed under cc by")]
    got = licenses.scan_licenses(_docs(spark, rows)).select("doc_id", "n_base", "labels").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 0, ""), (2, 0, ""), (2, 0, ""), (None, 1, "mit"), (None, 1, "mit"), (3, 0, "cc-by")], key=str)


def test_items_without_an_id_are_found(spark):
    item = "seven plain words that make one item"
    got = decontamination.contaminated(_docs(spark, [(1, f"before {item} after"), (2, "other words")]),
                                       spark.createDataFrame([(None, item)], "item_id long, text string"))
    assert [tuple(r) for r in got.select("doc_id", "item_id").collect()] == [(1, None)]
