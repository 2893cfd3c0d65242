import hashlib

import pytest
from corpus_rows import SENTENCES, documents, odd_documents

from gradeline.llm.fingerprints import compare_edited, fingerprint, fingerprint_texts, likeness
from gradeline.llm.queries import document_fingerprints


def quartile_steps(text):
    """Per bucket, how many quartiles its count exceeds, by plain counting."""
    data = text.encode()
    data = data.ljust(3, b"\0") if data else data
    counts = [0] * 256
    for a, b, c in zip(data, data[1:], data[2:]):
        counts[((a << 16 | b << 8 | c) * 0x9E3779B1 & 0xFFFFFFFF) >> 24] += 1
    ranked = sorted(counts)
    return [sum(count > ranked[at] for at in (64, 128, 192)) for count in counts]


@pytest.mark.parametrize("text", ["", "a", "über", SENTENCES[0], " ".join(SENTENCES) * 50, "\U0001f600" * 9])
def test_fingerprint_holds_the_quartile_of_each_bucket(text):
    bits = f"{int(fingerprint(text)[2:], 16):0768b}"
    assert [bits[i:i + 3].count("1") for i in range(0, 768, 3)] == quartile_steps(text)


def test_likeness_falls_with_each_difference():
    text = " ".join(SENTENCES)
    same, near, far = (fingerprint(t) for t in (text, text.replace("seven old", "nine young"), "1234567890 " * 30))
    assert likeness(same, same) == 1
    assert 1 > likeness(same, near) > 0.7 > likeness(same, far) >= 0
    assert likeness(fingerprint(""), same) == 0


def expected(texts):
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        mark = fingerprint(text)
        yield (len(text), hashlib.sha256(edited.encode()).hexdigest(), mark, fingerprint(edited),
               likeness(mark, fingerprint(edited)), likeness(mark, fingerprint(following)))


@pytest.mark.parametrize("count", [1, 2, 60])
def test_each_text_meets_the_next_also_across_ranges(spark, count):
    texts = [SENTENCES[i % 4][i % 7:] + f" {i}" * (i % 5) if i % 9 else "" for i in range(count)]
    docs = documents(spark, [(3 * i, text or None, "en", "a") for i, text in enumerate(texts)]).repartition(5)
    found = sorted(tuple(row) for row in compare_edited(docs).collect())
    assert found == [(3 * i, *row) for i, row in enumerate(expected(texts))]


def test_odd_rows_each_get_a_result(spark):
    docs = odd_documents(spark)
    rows = compare_edited(docs).collect()
    assert len(rows) == docs.count()
    assert all(0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1 for row in rows)
    assert fingerprint_texts(docs).where("fingerprint is null").count() == 0
    assert compare_edited(docs.limit(0)).count() == 0


def test_half_edited_documents_are_recognised(spark, small_dir):
    rows = document_fingerprints(spark, small_dir).collect()
    assert sum(row.near_edited > row.near_next for row in rows) > 0.95 * len(rows)
