"""Training-text operators against plain Python versions.  All texts are made up for the tests."""

import gzip
import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flockstat.llm import bpe, decontamination, jaccard_join, license_scan, passage_dedup, quality_model, quality_rules, token_files, toxicity, warc

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PROSE = [" ".join(f"w{(i * 7 + k * k * (i + 3)) % 997}" for k in range(40 + 5 * i)) + "." for i in range(12)]
ITEM = "Which of the nine small planets turns around its own axis faster than all others do today?"
PASSAGE = "Here is a passage that many pages share word for word. It has several sentences of some length. The last one ends it here for good."
ODD = [None, "", " \n\t ", "a", "x y z", "é" * 30 + " ñandú ﬁ 日本語 🙂", "same words " * 400, "long" * 20000,
       "<|endoftext|> it's 12 !!", "Released under the MIT License.\nand more words follow here"]
TEXTS = (ODD + PROSE + [PROSE[3], PROSE[5].replace("w", "W", 1), PROSE[7] + " one more", "Intro words come first. " + ITEM + " And the rest follows.",
                        PROSE[1] + " " + PASSAGE + " " + PROSE[2], PROSE[8] + " " + PASSAGE + " End of it."])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i % 3 == 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, ids string, kept boolean")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_statistics(docs):
    for row in quality_rules.apply_quality_rules(docs, keep=["doc_id", "kept"]).collect():
        text = TEXTS[row.doc_id] or ""
        found, covered, seen, again = words(text), set(), set(), 0
        counts = Counter(zip(found, found[1:], found[2:]))
        for i, gram in enumerate(zip(found, found[1:], found[2:])):
            if counts[gram] > 1:
                covered |= {i, i + 1, i + 2}
        for line in text.split("\n"):
            if words(line):
                again += line in seen
                seen.add(line)
        assert row[1:6] == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert row.base_failed == (len(found) < 50 or 2 * len(covered) > len(found))


def test_near_copies(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = words((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_classes(docs).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets}
    assert sum(i != c for i, c in least.items()) >= 3
    assert jaccard_join.similar_classes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [4, 7])
def test_large_groups_of_near_copies(spark, monkeypatch, block):
    """Classes equal brute force, and copies of one text are never paired with each other in blocks."""
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", block)
    dealt = []
    monkeypatch.setattr(jaccard_join, "_cells", lambda groups, cells=jaccard_join._cells: dealt.append(cells(groups)) or dealt[-1])

    def near(n, drift):
        """Copies with one word changed each; with ``drift`` every copy changes one more word than the last."""
        base, made = [f"b{k}" for k in range(120)], []
        for i in range(n):
            own = list(base)
            for k in range(i + 1 if drift else 1):
                own[(7 * k if drift else 3 * i) % 120] = f"c{k if drift else i}"
            made.append(" ".join(own))
        return made

    for texts in (near(24, False), near(15, True) + near(20, False) + PROSE):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
        least = list(range(len(texts)))
        for _ in texts:
            for a in range(len(texts)):
                for b in range(len(texts)):
                    if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                        least[a] = min(least[a], least[b])
        assert {r.doc_id: r.component_id for r in jaccard_join.similar_classes(docs).collect()} == dict(enumerate(least))
    assert dealt[0].count() == 0


def test_item_passages(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "x y"), (3, "x y")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_items(docs, items).collect()}
    assert [i for i, r in found.items() if r["items"]] == [4, TEXTS.index("Intro words come first. " + ITEM + " And the rest follows.")]
    assert found[4]["items"] == ["3"] and found[4].hits[0][:] == (0, 2)
    clean = {r.doc_id: r.text for r in decontamination.remove_item_passages(docs, items).collect()}
    assert 4 not in clean and not any(ITEM[:40] in (t or "") for t in clean.values())
    assert clean[10] == PROSE[0] and clean[0] is None


def test_items_in_several_blocks_are_cut_at_once(spark, monkeypatch):
    text = [f"t{i}" for i in range(60)]
    items = spark.createDataFrame([(i, " ".join(text[5 * i:5 * i + 12])) for i in range(4)], "item_id long, text string")
    rows = spark.createDataFrame([(0, " ".join(text)), (1, " ".join(text[:40])), (2, None), (3, "other words")], "doc_id long, text string")
    whole = sorted(decontamination.remove_item_passages(rows, items).collect())
    assert [r.doc_id for r in whole] == [0, 2, 3] and whole[0].text.split() == text[27:]
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 5)
    assert len(list(decontamination.item_automata(items))) > 1
    assert sorted(decontamination.remove_item_passages(rows, items).collect()) == whole


def test_findings_do_not_depend_on_blocks(spark, monkeypatch):
    text = [f"t{i}" for i in range(60)]
    items = spark.createDataFrame([(i, " ".join(text[5 * i:5 * i + 12])) for i in range(6)] + [(9, "x y")], "item_id long, text string")
    rows = [(1, " ".join(text)), (1, " ".join(text)), (1, "none x y"), (None, " ".join(text[3:20])), (None, "x y x y"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(map(str, decontamination.find_items(docs, items).collect()))
    kept = sorted(map(str, decontamination.remove_item_passages(docs, items).collect()))
    # Brute force: every word inside an occurrence of a ten-word window, or of a whole shorter item.
    windows = {tuple(text[5 * i + k:5 * i + k + 10]) for i in range(6) for k in range(3)} | {("x", "y")}
    hits = []
    for _, t in rows:
        w = (t or "").split()
        hits.append(len({k for a in range(len(w)) for g in windows if tuple(w[a:a + len(g)]) == g for k in range(a, a + len(g))}))
    assert sorted(sum(h.end - h.begin for h in r.hits) for r in decontamination.find_items(docs, items).collect()) == sorted(hits)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 3)
    assert len(list(decontamination.item_automata(items))) > 2
    assert sorted(map(str, decontamination.find_items(docs, items).collect())) == whole and len(whole) == len(rows)
    assert sorted(map(str, decontamination.remove_item_passages(docs, items).collect())) == kept


def test_repeated_passages(docs):
    found = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(docs).collect()}
    assert len(found) == len(TEXTS)
    holders = [i for i, t in enumerate(TEXTS) if PASSAGE in (t or "")]
    assert PASSAGE in found[holders[0]].text and PASSAGE[:50] not in found[holders[1]].text
    span = found[holders[1]].removed[-1]
    assert TEXTS[holders[1]][span.begin:span.end].endswith(PASSAGE)
    assert found[10].text == PROSE[0] and not found[10].removed


def test_unique_text_between_repeats_stays(spark):
    above, below = "Ten words stand above the text on every single page.", "Ten other words stand below the text on every page."
    poem, chinese = "Red sky\nCold sea\nOne boat\nNo wind", "春天的河水慢慢流过小镇旁边的旧桥\n孩子们在岸上放风筝"
    texts = [f"{above}\nfirst page\n{below}", f"{above}\n{poem}\n{below}", f"{above}\n{chinese}\n{below}", f"{above}\n{below}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in passage_dedup.remove_repeated_passages(rows).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: texts[2], 3: ""}


def test_repeats_of_short_lines_and_without_blanks_go(spark):
    song = "\n".join(f"{a} {b}" for a in ("red", "cold", "old", "new") for b in ("sky", "sea", "boat", "wind"))
    chinese = "春天的河水慢慢流过小镇旁边的旧桥。孩子们在岸上放风筝，老人坐在树下喝茶！远处的山还有一点雪，田里的人正忙着种菜。"
    texts = [f"A song\n{song}\nend", f"Their song\n{song}\nlast", f"另一个故事从这里开始。{chinese}就这样结束了。", f"今天我们说别的事情。{chinese}再见。"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in passage_dedup.remove_repeated_passages(rows).collect()}
    assert found == {0: texts[0], 1: "Their song\n\nlast", 2: texts[2], 3: "今天我们说别的事情。再见。"}


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_word_encoding(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, bpe.WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    for row in bpe.encode_texts(docs, path, decoded=True).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files(docs, tokenizers_dir, scratch):
    path = os.path.join(tokenizers_dir, token_files.BYTE_TOKENIZER)
    library, folder = Tokenizer.from_file(path), f"file://{scratch}/tokens"
    found = token_files.read_token_digests(token_files.write_token_files(docs, folder, path).select("shard", "width", "base"), folder)
    start, expected = 0, []
    for i, text in sorted([(0, None), *enumerate(TEXTS)], key=lambda r: r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found.collect())) == expected


def test_archives(spark, scratch):
    pages = [(i, None if i == 3 else f"http://a.test/{i}\n", None if i == 5 else "body %d " % (i % 4) * (300 if i % 2 else 3)) for i in range(20)]
    warc.register(spark)
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    records.write.format("warc").mode("append").save(f"file://{scratch}/pages")
    read = spark.read.format("warc").load(f"file://{scratch}/pages")
    found = {r.record_id: r for r in read.collect()}
    assert len(found) == 20
    for i, _, html in pages:
        payload, row = (html or "").encode(), found[f"urn:page:{i}"]
        last = max(j for j, _, h in pages if h == html)
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert (row.record_type, row.refers_to) == (("revisit", f"urn:page:{last}") if len(payload) >= 1000 and last != i else ("response", None))
        assert row.payload == (None if row.record_type == "revisit" else payload)
    assert read.where("record_type = 'revisit'").count() == sum(r.record_type == "revisit" for r in found.values())


def test_archives_of_other_tools(spark, scratch):
    def record(i):
        body = b"page %d " % i * 900
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Type: application/http\r\nContent-Length: {len(http)}\r\n\r\n"
        return head.encode() + http + b"\r\n\r\n"

    warc.register(spark)
    folder = f"{scratch}/mixed"
    pages = spark.createDataFrame([(100, None, "own")], "page_id long, url string, html string")
    warc.page_records(pages).write.format("warc").mode("append").save(f"file://{folder}")
    files = {"one-member.warc.gz": gzip.compress(b"".join(map(record, range(5)))), "plain.warc": b"".join(map(record, range(5, 8))),
             "members.warc.gz": b"".join(gzip.compress(record(i)) for i in range(8, 12)), f"records-{'0' * 32}.warc.gz": b"left by a failed write"}
    for name, data in files.items():
        with open(f"{folder}/{name}", "wb") as out:
            out.write(data)
    read = spark.read.format("warc").load(f"file://{folder}")
    found = {r.record_id: r.payload for r in read.collect()}
    assert found == {f"urn:{i}": b"page %d " % i * 900 for i in range(12)} | {"urn:page:100": b"own"}
    assert read.where("record_id = 'urn:3'").count() == 1


def test_licenses_equal_a_search_of_all_windows(spark):
    templates = {"A": ["this work is under licence a four"], "A-SA": ["this work is under licence a share alike four"], "B": ["use of b is free"]}
    made = random.Random(3)
    bits = [t for ts in templates.values() for t in ts] + ["some other words", "this work", "is free", "licence a", "share alike four"]
    texts = [" ".join(made.choices(bits, k=made.randrange(1, 5))) for _ in range(60)] + [None, "", "one"]

    def search(text):
        words = (text or "").split()
        pairs, found = [f"{a} {b}" for a, b in zip(words, words[1:])], []
        for name, (t,) in templates.items():
            own = set(license_scan.template_pairs(t))
            for a in range(len(pairs)):
                for b in range(a + 1, min(len(pairs), a + 2 * len(own)) + 1):
                    window = set(pairs[a:b])
                    dice = 2 * len(window & own) / (len(window) + len(own))
                    if dice >= 0.8:
                        found.append((dice, a, b, name))
        taken = []
        for dice, a, b, name in sorted(found, reverse=True):
            if not any(a < d and c < b and (other > dice or name == n) for other, c, d, n in taken):
                taken.append((dice, a, b, name))
        return sorted({name for *_, name in taken})

    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [(r.text, r.licenses) for r in license_scan.scan_licenses(rows, templates=templates).collect()]
    assert found == [(t, search(t)) for t in texts]


def test_licenses(docs):
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(docs).collect()}
    assert {i: x for i, x in found.items() if x} == {9: ["MIT"]}


def test_licenses_inside_longer_texts(spark):
    bsd, mit = license_scan.TEMPLATES["BSD-3-Clause"][-1], license_scan.TEMPLATES["MIT"][-1]
    before, after = "Some words about the use of this program come first. " * 5, " And the rest of the page follows here." * 5
    texts = {"This project is released under the MIT License.": ["MIT"],
             "Copyright 2020 Jane Doe. Released under the MIT License.": ["MIT"],
             before + textwrap.fill(mit, 60) + after: ["MIT"], before + textwrap.fill(bsd, 70) + after: ["BSD-3-Clause"],
             before + "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License." + after: ["CC-BY-NC-4.0"],
             "This work is licensed under a Creative Commons Attribution 4.0 License. " + before
             + "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-4.0", "CC-BY-SA-4.0"],
             before + after: []}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.licenses for r in license_scan.scan_licenses(rows).collect()} == texts


def test_rules_score_held_out_texts():
    rng = np.random.default_rng(1)
    values = rng.random((2000, len(quality_model.STATISTICS)))
    labels = ((values[:, 2] < 0.6) & (values[:, 6] < 0.7)).astype(int)
    bias, rules = quality_model.fit_rules(values[:1500], labels[:1500])
    score = bias + sum(r.weight * r.holds(values[1500:]) for r in rules)
    assert ((score > 0) == labels[1500:]).mean() > 0.95
    assert quality_model.fit_rules(values[:0], labels[:0]) == (0.0, [])


def test_toxicity_on_held_out_texts():
    rng = np.random.default_rng(2)
    # "grum..." stands for an insult in these made-up texts.
    made = [(" ".join(f"v{n}" for n in rng.integers(0, 300, 60)) + (f" grum{rng.integers(0, 99)}x" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    network = toxicity.train_toxicity(pa.chunked_array([[t for t, _ in made[:400]]]), np.array([y for _, y in made[:400]]))
    (_, _, data, offsets), = toxicity.pieces(pa.array([t for t, _ in made[400:]] + [""]))
    scores = network.measure(data, offsets)[0]
    assert ((scores[:-1] >= 0.5) == np.array([y for _, y in made[400:]])).mean() > 0.95 and scores[-1] == 0
