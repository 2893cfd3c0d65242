"""The named corpus jobs and the pipeline against plain Python, on small made-up tables."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from corpus_rows import SENTENCES, documents, odd_documents
from test_repeats_and_simhash import brute_groups, kept_bytes
from test_text_rules import measures

import corpus_pipeline
from gradeline.llm import queries
from gradeline.llm.simhash import fingerprint

OTHER = ["grk zst pfl xch dvor brzk", "zst dvor krpt pfl grk smrt", "xch xch brzk dvor zst krpt", "smrt pfl grk brzk xch zst"]
# The credentials are made up for the tests.
EXTRAS = ["", 'api_key = "abcdefgh12345" ', "AKIA" + "C3" * 7 + " token:short ", "0123456789abcdef" * 3 + " ",
          "PASSWORD='hunter2hunter2' secret=abc \U0001f600 ", "user=alice99 qX7" + "aB3" * 8 + " "]
ITEM = "which planet has the tallest known volcano of them all. it is mars with olympus mons"


def corpus():
    """``(doc_id, text, lang, source)`` of 240 documents in two languages."""
    rows = []
    for i in range(240):
        lines = OTHER if i % 3 == 0 else SENTENCES
        body = "\n".join(f"{lines[(i + k) % 4]} {i * k}" for k in range(1 + i % 7))
        rows.append((i, EXTRAS[i % 6] + body, "xx" if i % 3 == 0 else "en", ["a", "b", None][i % 5 % 3]))
    copied = " ".join(f"{line} again" for line in SENTENCES)
    rows += [(300, copied, "en", "a"), (301, copied, "en", "b"), (302, f"{SENTENCES[2]} {ITEM} {SENTENCES[3]}", "en", "a"),
             (303, None, "en", "a"), (304, "12 34", None, "b"), (305, "a b c d e f " * 6, "en", "b")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, rows).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(df):
    found = df.collect()
    assert len(found) == len({row.doc_id for row in found})
    return {row.doc_id: row for row in found}


def level_targets(sizes, weights, limit=3):
    """Targets by filling sources up one after the other."""
    targets, open_ = {}, dict(zip(sizes, weights))
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        shares = {source: left * weight / sum(open_.values()) for source, weight in open_.items()}
        over = [source for source, share in shares.items() if share > limit * sizes[source]]
        if not over:
            return targets | shares
        for source in over:
            targets[source] = limit * sizes[source]
            del open_[source]


def test_source_mix(spark, folder, rows):
    found = by_id(queries.source_mix(spark, folder))
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    source_of = {i: source for i, _, _, source in rows}
    sizes = {source: sum(size[i] for i in size if source_of[i] == source) for source in ("a", "b", None)}
    targets, taken = level_targets(sizes, (1, 2, 3)), Counter()
    assert found.keys() == size.keys()
    for i, row in found.items():
        assert (row.size, row.source_size) == (size[i], sizes[source_of[i]])
        assert row.target == pytest.approx(targets[source_of[i]])
        assert 0 <= row.taken <= 3 * row.size
        taken[source_of[i]] += row.taken
    assert all(abs(taken[source] - target) <= max(size.values()) for source, target in targets.items())
    assert {i: row.taken for i, row in by_id(queries.source_mix(spark, folder)).items()} == {
        i: row.taken for i, row in found.items()}


def test_document_languages(spark, folder, rows):
    found = by_id(queries.document_languages(spark, folder))
    assert {i: row.held_out for i, row in found.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, *_ in rows}
    assert {i for i, row in found.items() if row.lang_pred == "und"} == {303, 304}
    assert all(0 <= row.score <= 1 for row in found.values())
    tested = [(found[i].lang_pred, lang) for i, _, lang, _ in rows if found[i].held_out and i < 300]
    assert len(tested) > 30 and sum(a == b for a, b in tested) >= 0.95 * len(tested)


def plain_spans(text):
    """Start, kind and end of the credentials that count on their own."""
    assign = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[kind], start, stop) for start, kind, stop in sorted(found)]


def test_document_secrets(spark, folder, rows):
    found = by_id(queries.document_secrets(spark, folder))
    for i, text, *_ in rows:
        row, spans = found[i], plain_spans(text or "")
        joined = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, *_ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(row.spans.split(",")) | {""}
    assert "login:0:12,opaque:13:40" in found[5].spans


def test_document_quality(spark, folder, rows):
    found = by_id(queries.document_quality(spark, folder))
    for i, text, *_ in rows:
        row, counts = found[i], measures(text or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)
    assert found[305].base_failed and found[300].kept


def test_repeated_strings(spark, folder, rows):
    expected = kept_bytes([(i, text or "") for i, text, *_ in rows])
    found = by_id(queries.repeated_strings(spark, folder))
    assert {i: (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) for i, row in found.items()} == {
        i: (*counts, hashlib.sha256(kept).hexdigest()) for i, (*counts, kept) in expected.items()}


def test_near_duplicates(spark, folder, rows):
    prints = {i: fingerprint(text, 3) for i, text, *_ in rows}
    groups = brute_groups(prints)
    found = by_id(queries.near_duplicates(spark, folder))
    assert {i: (row.fingerprint, row.component_id) for i, row in found.items()} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_benchmark_leaks(spark, folder):
    assert [(row.doc_id, row.item_id, row.overlap) for row in queries.benchmark_leaks(spark, folder).collect()] == [(302, 1, 1.0)]


def plain_rule(host, path):
    fitting = [(len(rule.host), len(rule.path), rule) for rule in queries.URL_RULES
               if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)]
    return max(fitting, key=lambda found: found[:2], default=(0, 0, None))[2]


def test_page_url_verdicts(spark, tmp_path):
    hosts = ["Example.com", "www.example.com", "a.www.example.com", "shop.net", "badexample.com", "news.org", "casino.org"]
    urls = [f"https://{host}{path}{i}.html{end}" for i, (host, path, end) in enumerate(
        (host, path, end) for host in hosts for path in ("/en/", "/es/", "/fr/", "/") for end in ("", "?q=1/2", "#top"))]
    urls += [f"http://casino.org/win/{i}" for i in range(100, 160)] + [None, "", "no scheme", "http://example.com?x=/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(i, int(i >= 100), 1) for i in range(160)], "doc_id long, toxic int, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = {row.page_id: row for row in queries.page_url_verdicts(spark, str(tmp_path)).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
        host, rule = host.lower(), plain_rule(host.lower(), path)
        assert (found[i].host, found[i].path) == (host, path)
        assert found[i].rule == (rule and rule.host + rule.path)
        assert found[i].verdict == (rule.verdict if rule else "block" if "/win/" in path else found[i].verdict)
    assert found[urls.index("http://casino.org/win/100")].verdict == "block"


def test_pipeline_applies_every_stage(spark, folder, rows):
    """Short and repetitive texts, copies and leaks go; secrets are masked; sources are mixed."""
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "near-duplicates", "benchmark decontamination", "secret masking", "source mixing"]
    mixed = corpus_pipeline.run(spark, folder)
    found = mixed.collect()
    ids = {row.doc_id for row in found}
    assert mixed.columns[:-1] == documents(spark, rows[:1]).columns
    assert ids and not ids & {302, 303, 304, 305} and len(ids & {300, 301}) <= 1
    assert not any(plain_spans(row.text) for row in found)
    assert max(Counter(row.doc_id for row in found).values()) <= 3


def test_jobs_on_odd_and_empty_tables(spark, tmp_path):
    odd = odd_documents(spark)
    for name, docs, n in (("odd", odd, odd.count()), ("empty", odd.limit(0), 0)):
        folder = f"{tmp_path}/{name}"
        docs.write.parquet(f"{folder}/documents.parquet")
        for job in (queries.source_mix, queries.document_secrets, queries.document_quality, queries.near_duplicates):
            assert job(spark, folder).count() == n, job.__name__
