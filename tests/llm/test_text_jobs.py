"""Text jobs against brute force, exact round trips and held-out labels, on small rows made here."""

import hashlib
import io
import os
import random
import re
import time
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sojourn.llm import (
    decontaminate,
    html_text,
    pieces,
    quality,
    secret_scan,
    simhash,
    token_counts,
    token_files,
    top_vectors,
    toxicity,
)
from sojourn.llm.components import connected

WORDS = "the heron stood in shallow water while a barge went by and nobody on deck looked up".split()
# Made up for these tests: odd white space, signs of the tokenizers' own, and characters that no piece has.
ODD = [None, "", " ", "a", " a  b ", "x\n\n y\t", "▁▁ z", "<|endoftext|> <s> hi</s>", "é̀ 中文😀\0", "w" * 3000, "same", "same"]
ODD += ["a \u00a0 \u00a0 b", "a\u00a0 \u00a0 \u00a0c", "x \u3000 \u2003 y"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    return ODD + [" ".join(pick.choices(WORDS, k=pick.randint(1, 60))) + "." for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"old {i}") for i, t in enumerate(texts)]
    # Columns named like those that the jobs add.
    names = ["n_tokens", "Pieces", "score", "items", "fingerprint"]
    frame = spark.createDataFrame(rows, "doc_id long, text string, note string").repartition(3)
    return frame.select("*", *[F.col("note").alias(n) for n in names])


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library_and_decode_to_the_text(docs, texts):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = pieces.encode_documents(docs, model)
    assert encoded.columns.count("pieces") == 1 and "Pieces" not in encoded.columns
    for row in pieces.decode_documents(encoded, model).collect():
        text = texts[row.doc_id] or ""
        assert row.pieces == library.encode(text), text
        assert row.decoded == text.replace("▁", " ")


def test_pieces_of_words_that_end_where_sorted_bytes_end():
    """Among many words, suffixes of exactly eight bytes sort before longer ones."""
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pick = random.Random(5)
    stems = ["teach", "teacher", "teachers", "inter", "nation", "national", "er", "s", "ing", "water"]
    words = sorted({"".join(pick.choices(stems, k=pick.randint(1, 4))) for _ in range(4000)})
    assert encoded(pieces.PieceModel(path), ["▁" + w for w in words]) == library.encode(words)


def encoded(model, words):
    ids, lengths = pieces.encode_words(model, words)
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]


def test_pieces_of_long_texts_without_spaces():
    """Parts of long words fit together, or the word is encoded whole."""
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pick = random.Random(6)
    letters = "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    words = ["".join(WORDS * 300), letters, "é中😀文" * 900, "a" * 5003, "ab" * 4001, "=" * 3000, "short", "x" * 1101]
    assert encoded(pieces.PieceModel(path), ["▁" + w for w in words]) == library.encode(words)


def test_token_counts(docs, texts):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in token_counts.count_tokens(docs, model, limit=20).collect():
        text = texts[row.doc_id] or ""
        n = len(library.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 20), text


def test_token_files_round_trip(docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, str(tmp_path), path, end=2)
    rows = token_files.read_token_files(files, str(tmp_path)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, text
        start += len(ids)


def test_token_ids_around_white_space_and_signs():
    """Made-up texts in which tokens could span the places where texts are cut."""
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pick = random.Random(8)
    bits = [" ", " ", "\n", "\t", "a", "it's", "don't", "x.", "...", "'", "(b)", "<|endoftext|>", "\u00a0", "9,", "»,", "é!", "\n\n"]
    texts = ["".join(pick.choices(bits, k=pick.randint(0, 12))) for _ in range(3000)]
    found = token_files.encode_texts(pa.array(texts), path, end=2)
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_single_documents_and_damage():
    file = io.BytesIO()
    writer = token_files.TokenFileWriter(file, 70_000)
    for key, ids in ((3, [1, 2]), (8, []), (9, [69_999] * 50)):
        writer.add(key, np.array(ids, np.int64))
    writer.finish()
    data = bytearray(file.getvalue())
    reader = token_files.TokenFileReader(io.BytesIO(data), len(data))
    assert reader.document(9).tolist() == [69_999] * 50 and reader.document(8).tolist() == []
    with pytest.raises(KeyError):
        reader.document(4)
    reader.frames[0, 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        reader.document(3)


def plain_components(prints, distance):
    ids = sorted(prints)
    found = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    found[b] = min(found[a], found[b])
    return found


def test_near_copies_equal_brute_force(spark):
    pick = random.Random(1)
    base = " ".join(pick.choices(WORDS, k=120)).split()
    rows = [None, "", "one", "ONE", "one two"]
    rows += [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 60, 5)]
    rows += [" ".join(pick.choices(WORDS, k=40)) for _ in range(15)]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_copies(frame).collect()}
    expected = plain_components({i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(rows)}, 3)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert got[0].fingerprint == 0 and got[2].fingerprint == got[3].fingerprint
    assert simhash.near_copies(frame.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_fingerprint_links_lose_no_connection(spark, distance):
    pick = random.Random(distance)
    prints = {}
    for i in range(150):
        seed = pick.choice(list(prints.values())) if prints and pick.random() < 0.8 else pick.getrandbits(64)
        for _ in range(pick.randint(1, 5)):
            seed ^= 1 << pick.randrange(64)
        prints.setdefault(i, seed)
    signed = [(i, x - (1 << 64) if x >> 63 else x) for i, x in prints.items()]
    frame = spark.createDataFrame(signed, "id long, fingerprint long")
    found = {i: i for i in prints} | {
        r.id: r.component for r in connected(simhash.fingerprint_links(frame, distance)).collect()
    }
    whole = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if whole[a] < whole[b] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    whole[b], changed = whole[a], True
    assert found == whole


def test_crowded_fingerprint_groups_are_split(spark):
    """Fingerprints that share three bytes but are far apart, with some near ones among them."""
    pick = random.Random(9)
    prints = [0xABCDEF | pick.getrandbits(40) << 24 for _ in range(120)]
    prints += [p ^ (1 << pick.randrange(24, 64)) ^ (1 << pick.randrange(24, 64)) for p in prints[:40]]
    prints = dict(enumerate(dict.fromkeys(prints)))
    frame = spark.createDataFrame([(i, x - (1 << 64) if x >> 63 else x) for i, x in prints.items()], "id long, fingerprint long")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        crowded = simhash.link_groups(simhash.indexed(frame, simhash.byte_masks(3)), 3, limit=20)
        assert crowded.where("not linked").select("a").distinct().count() == len(prints)
        links = connected(simhash.fingerprint_links(frame, 3, limit=20)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    found = {i: i for i in prints} | {r.id: r.component for r in links}
    assert found == plain_components(prints, 3)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (60, 50)], "a long, b long")
    found = {r.id: r.component for r in connected(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50}


@pytest.mark.parametrize("block", [40, 4_000_000])
def test_contamination_equals_brute_force(spark, docs, texts, block):
    items = [(1, " ".join(WORDS)), (2, "a barge"), (3, None), (4, "!!"), (10, texts[20]), (10, texts[21]), (2, "same")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.find_contamination(docs, bench, length=4, block=block).collect()

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for row in found:
        own = words(texts[row.doc_id])
        hit, names = set(), set()
        for name, text in items:
            item = words(text)
            for i in range(max(1, len(item) - 3) if item else 0):
                window = item[i : i + 4]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(name))
        spans = zip(row.hit_spans[::2], row.hit_spans[1::2], strict=True)
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
        assert {i for a, b in spans for i in range(a, b)} == hit
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert not decontaminate.find_contamination(docs, bench.limit(0)).where("contaminated").count()


def test_top_products_equal_brute_force(spark):
    random_numbers = np.random.default_rng(2)
    vectors = random_numbers.normal(0, 0.2, (400, 12)).round(2)
    vectors[50:60] = vectors[49]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = top_vectors.top_products(frame, frame.where("vec_id % 25 = 0"), k=7, block=5, rows=90)
    whole = np.floor(vectors * 1024).astype(int)
    expected = []
    for q in range(0, 400, 25):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort([np.arange(400), -scores]) if i != q][:7]
        expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == expected
    assert top_vectors.top_products(frame, frame.limit(0)).count() == 0
    assert top_vectors.top_products(frame.where("vec_id < 3"), frame.where("vec_id = 1")).count() == 2


def test_top_products_of_very_large_components(spark):
    """Scores that leave the range of a long count as the nearest long; all others are exact."""
    values = [[1e5, -2.5], [3e6, 1.0], [-7e7, 0.5], [1e300, 0.0], [0.25, 0.125], [-1e300, 3.0], [0.0, 9e15], [2.0], []]
    frame = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>").repartition(2)
    scaled = [[int(Fraction(x) * 1024 // 1) for x in v] for v in values]
    expected = []
    for q, query in enumerate(scaled):
        scores = {i: sum(a * b for a, b in zip(v, query, strict=False)) for i, v in enumerate(scaled) if i != q}
        cut = {i: min(max(s, -(1 << 63)), (1 << 63) - 1) for i, s in scores.items()}
        best = sorted(cut, key=lambda i: (-cut[i], i))[:6]
        expected += [(q, rank + 1, i, cut[i]) for rank, i in enumerate(best)]
    got = top_vectors.top_products(frame, frame.union(frame), k=6, block=2, rows=3)
    assert sorted(map(tuple, got.collect())) == expected


def test_page_text():
    page = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><a>Home</a></nav>
    <div class="ad">Buy, now.</div><article><h1>On&nbsp;herons</h1><p>They <b>stand</b>,<br>they&amp;wait.
    <p hidden>no<p>And <i>fish</i>.<script>var t="</p>";</script><ul><li>one<li>two</ul>
    <form>Search</form><div id="reader-comments"><p>First!</p></div></article><footer>&copy; me</footer></body></html>"""
    assert html_text.main_text(page) == "On herons They stand, they&wait. And fish. one two"
    assert html_text.main_text("") == "" and html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("just text &lt;") == "just text <"


def test_names_within_an_article_need_more_than_one_word():
    body = "The heron, as ever, stood still; the barge went by. " * 3
    page = '<article><h1>Herons</h1><div class="article-body ad-free"><p>{0}</p></div><div class="share">Tell, all.</div></article>'
    assert html_text.main_text(page.format(body)) == f"Herons {body.strip()}"
    page = '<main><div id="search-results-explained"><p>{0}</p></div><section class="comments"><p>{0}{0}</p></section></main>'
    assert html_text.main_text(page.format(body)) == body.strip()


def test_paths_choose_the_content_of_pages_without_an_article():
    body = "The heron, as ever, stood still; the barge went by. " * 4
    links = "".join(f"<div><b>Page {i}</b></div>" for i in range(9))
    page = f"<body><section>{links}</section><div><div><p>{body}</p><h2>Later</h2><p>{body}</p></div></div><section>{links}</section></body>"
    assert html_text.main_text(page) == f"{body}Later {body}".strip()
    assert html_text.main_text(page, share=0).startswith("Page 0 Page 1")


@pytest.mark.parametrize("part", ["<font><div>a, b", "<article>a", "<b>x<p>", "<i><b></u>c</p>", "<div class='ad'>z<span>"])
def test_time_of_pages_with_unclosed_elements_grows_with_their_length(part):
    """Made-up broken pages; their elements are nested as deeply as the page is long."""
    started = time.process_time()
    html_text.main_text(part * 40_000)
    assert time.process_time() - started < 20


def test_page_texts_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "<p>Hé.</p>", "b")], "page_id long, html string, text string")
    rows = html_text.extract_text(pages).orderBy("page_id").collect()
    assert [tuple(r) for r in rows] == [(1, "", 0), (2, "Hé.", 3)]


def labelled(spark, bad, n=600):
    """Texts of which every third is made with `bad` and labelled 0."""
    pick = random.Random(4)
    rows = []
    for i in range(n):
        words = pick.choices(WORDS, k=pick.randint(8, 40))
        rows.append((i, " ".join(bad(words, pick) if i % 3 == 0 else words), int(i % 3 > 0)))
    rows += [(n, None, None), (n + 1, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_quality_on_held_out_ratings(spark):
    def spoil(words, pick):
        return [w.upper() + "!!" for w in words]

    rows = labelled(spark, spoil)
    # Three grades: long good texts are better than short ones.
    graded = rows.withColumn("label", F.when(F.length("text") > 130, F.col("label") * 2).otherwise(F.col("label")))
    model = quality.fit_quality(rows.drop("label"), graded.where("doc_id < 400"), "label")
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    found = quality.grade_documents(graded.where("doc_id >= 400"), model)
    assert found.where("label is not null and selected != (label > 0)").count() <= 4
    assert found.where("expected_grade < 0 or expected_grade > 2 or expected_grade is null").count() == 0
    empty = quality.fit_quality(rows.drop("label"), graded.limit(0), "label")
    assert quality.grade_documents(rows, empty).where("selected").count() == 0


def test_grades_can_start_at_any_number(spark):
    """Made-up texts: those of the lowest grade are not selected, whatever its number is."""
    pick = random.Random(4)
    texts = [(i, " ".join(pick.choices(WORDS if i % 2 else ["BUY", "now!!!", "$$$", "free"], k=30)), 5 - 4 * (i % 2 == 0)) for i in range(200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    graded = quality.grade_documents(rows, quality.fit_quality(rows.drop("quality"), rows.select("doc_id", "quality")))
    assert graded.where("selected != (quality = 5)").count() == 0
    assert graded.where("expected_grade < 1 or expected_grade > 5").count() == 0


def test_toxicity_on_held_out_labels(spark):
    def insult(words, pick):
        return [*words[:4], pick.choice(["nitwitted,", "Nitwits", "nitwit"]), *words[4:]]

    rows = labelled(spark, insult).withColumn("toxic", 1 - F.col("label")).drop("label")
    model = toxicity.fit_toxicity(rows.drop("toxic"), rows.where("doc_id < 400"))
    found = toxicity.score_toxicity(rows.where("doc_id >= 400"), model)
    assert found.where("toxic is not null and predicted != toxic").count() <= 2
    assert found.where("toxic is null and predicted = 1").count() == 0


def test_machine_learns_a_pair_of_terms():
    """Neither term alone tells the label; both together do."""
    pick = np.random.default_rng(0)
    both = pick.integers(0, 2, (800, 2)).astype(bool)
    terms = [np.flatnonzero([a, b, True]) for a, b in both]
    rows = toxicity.SparseRows(np.concatenate(terms), np.ones(sum(map(len, terms))), np.array([len(t) for t in terms]))
    labels = (both[:, 0] == both[:, 1]).astype(int)
    model = toxicity.fit_machine(rows, labels)
    assert ((model.score(rows) > 0.5) == labels).mean() > 0.95


def test_secrets_are_hidden(spark):
    # All keys and passwords here are made up for the test.
    rows = []
    for i in range(120):
        key = hashlib.sha256(str(i).encode()).hexdigest()
        rows += [f'the token = "{key[:40]}" here', f"see order {int(key[:12], 16):016d} today", f"is AKIA{key[:16].upper()} it"]
    rows += [None, "", "nothing at all"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    findings = secret_scan.list_findings(docs.where("doc_id < 200")).withColumn("label", secret_scan.known_secret())
    model = secret_scan.fit_secrets(findings)
    for row in secret_scan.redact_secrets(docs, model).where("doc_id >= 200").collect():
        text = rows[row.doc_id]
        secret = bool(text) and ("token" in text or "AKIA" in text)
        assert row.n_secrets == secret, text
        if secret:
            a, b = row.secret_spans
            assert row.text == text[:a] + "[SECRET]" + text[b:]
        else:
            assert row.text == text
    empty = secret_scan.fit_secrets(findings.limit(0))
    assert secret_scan.redact_secrets(docs.limit(0), empty).count() == 0


def test_rare_secrets_are_learned(spark):
    # The order numbers and keys are made up for the test.
    rows = [f"see order {i * 7_919_993:016d} today" for i in range(6000)]
    rows += [f"is AKIA{hashlib.sha256(str(i).encode()).hexdigest()[:16].upper()} it" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    findings = secret_scan.list_findings(docs).withColumn("label", secret_scan.known_secret())
    model = secret_scan.fit_secrets(findings, sample=200)
    found = secret_scan.redact_secrets(docs, model).where("n_secrets > 0")
    assert sorted(r.doc_id for r in found.collect()) == list(range(6000, 6005))


def test_key_blocks_and_passwords_in_addresses_are_hidden_and_placeholders_stay(spark):
    # All keys, passwords and placeholders here are made up for the test.
    rows = []
    for i in range(150):
        key = hashlib.sha256(str(i).encode()).hexdigest()
        rows += [
            f"-----BEGIN RSA PRIVATE KEY-----\n{key}\n{key[::-1]}\n-----END RSA PRIVATE KEY-----",
            f"postgres://user{i}:pw{key[:9]}@host/db", f'the secret = "{key[:20]}" here',
            f'the password = "your_password_here" for {i}', f"see order {int(key[:12], 16):016d} today",
        ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    findings = secret_scan.list_findings(docs.where("doc_id < 500")).withColumn("label", secret_scan.known_secret())
    clean = secret_scan.redact_secrets(docs, secret_scan.fit_secrets(findings)).where("doc_id >= 500")
    for row in clean.collect():
        i, kind = divmod(row.doc_id, 5)
        hidden = ["[SECRET]", f"postgres://user{i}:[SECRET]@host/db", 'the secret = "[SECRET]" here']
        assert row.text == (hidden[kind] if kind < 3 else rows[row.doc_id])


def test_secrets_are_found_in_order_without_overlaps():
    # Made up: a password that holds a key block's beginning, and addresses in quotes.
    text = 'token = "-----BEGIN PRIVATE KEY-----ab" then url: "ftp://a:bcd@h" and ftp://x:yz@h'
    places = list(secret_scan.candidates(text))
    assert [text[a:b] for a, b in places] == ['-----BEGIN PRIVATE KEY-----ab" then url: "ftp://a:bcd@h" and ftp://x:yz@h']
    found = [("ftp://a:bcd@h" in t, [t[a:b] for a, b in secret_scan.candidates(t)]) for t in ["x ftp://a:bcd@h, pwd = q1", "pwd=ftp://a:b@h"]]
    assert found == [(True, ["bcd", "q1"]), (False, ["b"])]


def test_short_passwords_are_hidden(spark):
    # All passwords here are made up for the test.
    secrets = ["hunter2", "Tr0ub4dor&3", "correct horse battery staple", "swordfish"]
    rows = [f'the password = "{s}" here' for s in secrets] + ["pwd: Tr0ub4dor&3, then", 'see order 0012345678901234 today']
    rows += [f"see order {i * 7_919_993:016d} today" for i in range(60)]
    rows += [f'a token = "{hashlib.sha256(str(i).encode()).hexdigest()[: 4 + i % 30]}" there' for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    findings = secret_scan.list_findings(docs.where("doc_id > 5")).withColumn("label", secret_scan.known_secret())
    found = secret_scan.redact_secrets(docs, secret_scan.fit_secrets(findings)).where("doc_id < 6").orderBy("doc_id")
    assert [r.text for r in found.collect()] == ['the password = "[SECRET]" here'] * 4 + ["pwd: [SECRET], then", rows[5]]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_text_keeps_short_parts_of_an_article(tag):
    long = "The heron, as ever, stood still; the barge, late again, went by. " * 6
    parts = [long.strip(), "Bread.", "Salt, and tea", "12", "So it goes."]
    page = """<body><div class="menu"><ul><li>Home</ul></div><div class="content with-sidebar"><{0}><p>{1}</p><ul><li>{2}<li>{3}</ul>
    <table><tr><td>{4}</table><blockquote>{5}</blockquote></{0}><div class="sidebar">Read on</div></div></body>"""
    assert html_text.main_text(page.format(tag, *parts)) == " ".join(parts)
