"""The jobs over a folder of tables: columns, types and digests, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import zlib

import pytest
import xxhash

from songline.llm import (bpe, decontamination, languages, licenses, personal_data, repeated_lines, secrets, sharding, simhash,
                          token_counts, vector_join)
from songline.llm.token_counts import load_tokenizer, tokenizer_file

TEXT = "Under the MIT License. ¡Über! token = abcdefghijkl1234 mail jo@example.org one two three four five six seven eight nine ten"
JOBS = {
    licenses.document_licenses: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
                                "labels string, score double",
    vector_join.embedding_near_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    secrets.document_secrets: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    decontamination.document_contamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
                                            "contaminated boolean",
    sharding.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    token_counts.document_token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    languages.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    bpe.document_bpe_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    simhash.document_near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    repeated_lines.documents_without_repeats: "doc_id bigint, text string, n_removed int",
    personal_data.document_personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
                                          "spans string",
}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [(1, None), (2, ""), (3, " \n"), (4, TEXT), (5, TEXT), (6, "x" * 20_000), (7, "la le li lo " * 9)]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b", "One two, three four five six seven eight nine TEN"), ("a", "mit license"), ("c", None)],
                          "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, None, 1), (4, [0.0, 0.0], None), (5, [0.0, 1.0], 2)],
                          "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def results(spark, folder):
    return {job: job(spark, folder) for job in JOBS}


def row(results, job, key):
    return next(r for r in results[job].collect() if r[0] == key)


def test_columns_and_types(results):
    for job, columns in JOBS.items():
        wanted = [tuple(column.split(" ")) for column in columns.split(", ")]
        assert [column for column in results[job].dtypes if column in wanted] == wanted, job.__name__
        assert sorted(r[0] for r in results[job].collect()) == ([1, 2, 3, 4, 5] if "vec_id" in columns else list(range(1, 8))), job.__name__


def test_values(results):
    found = row(results, licenses.document_licenses, 4)
    assert (found.n_words, found.n_base, found.first_word, found.last_word, found.base_labels) == (21, 1, 2, 2, "mit")
    found = row(results, secrets.document_secrets, 4)
    at = TEXT.index("token"), TEXT.index("1234") + 4
    assert (found.n_assign, found.base_sha256) == (1, sha(f"assign:{at[0]}:{at[1]}"))
    found = row(results, decontamination.document_contamination, 5)
    assert (found.n_words, found.n_hit, found.n_items, found.items_sha256, found.contaminated) == (21, 12, 2, sha("a,b"), True)
    found = row(results, decontamination.document_contamination, 1)
    assert (found.n_words, found.n_hit, found.n_items, found.items_sha256, found.contaminated) == (0, 0, 0, sha(""), False)
    found = row(results, sharding.document_shards, 4)
    assert (found["size"], found.text_crc32, found.law) == (len(TEXT.encode()) + 1, zlib.crc32(TEXT.encode()), "rows")
    found = row(results, personal_data.document_personal_data, 4)
    at = TEXT.index("jo@"), TEXT.index(".org") + 4
    assert (found.n_email, found.base_sha256) == (1, sha(f"email:{at[0]}:{at[1]}"))
    assert [row(results, languages.document_languages, i).lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert [(r.n_links, r.component_id, r.kept) for r in results[vector_join.embedding_near_duplicates].orderBy("vec_id").collect()] == [
        (1, 1, True), (1, 1, False), (0, 3, True), (0, 4, True), (0, 5, True)]


def test_tokens_equal_the_tokenizer(results):
    counter = load_tokenizer(tokenizer_file("word_bpe_49k.json"))
    found = row(results, token_counts.document_token_counts, 4)
    assert (found.n_bytes, found.n_tokens) == (len(TEXT.encode()), len(counter.encode(TEXT, add_special_tokens=False).ids))
    encoder = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    ids = encoder.encode(TEXT, add_special_tokens=False).ids
    found = row(results, bpe.document_bpe_digests, 4)
    assert (found.n_tokens, found.ids_sha256, found.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(TEXT))


def test_fingerprints_of_three_words(results):
    words = TEXT.translate({c: c + 32 for c in range(65, 91)}).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in results[simhash.document_near_duplicates].collect()}
    assert found[4] == found[5] == (f"{bits:016x}", 4)
    assert found[1] == found[2] == found[3] == ("0" * 16, 1)
