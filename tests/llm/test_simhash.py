import re

import xxhash

from jobtide.llm.simhash import fingerprint, first_of_each, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_match_brute_force(spark, documents, prose):
    base = prose(1, 300).split()
    near = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(0, 300, 6)]
    texts = [None, "", "  ", "one", "One", *near, *near[:5], *(prose(k, 40) for k in range(2, 30))]
    ids = [3 * i + 1 for i in range(len(texts))]
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts, strict=True)}
    assert all(fingerprint(t) == prints[i] for i, t in zip(ids, texts, strict=True))
    least = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            least[a] = min(least[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 4)
    docs = documents([*zip(ids, texts, strict=True), (ids[9], texts[9])])
    got = near_duplicates(docs).collect()
    assert len(got) == len(ids) + 1
    assert {r.id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], least[i]) for i in ids}
    stays = first_of_each(docs)
    assert stays.columns == docs.columns
    assert sorted(r.doc_id for r in stays.collect()) == sorted(set(least.values()))
    assert first_of_each(documents([])).count() == 0
