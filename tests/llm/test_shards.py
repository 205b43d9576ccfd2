from collections import Counter

import pytest

from labelflow.llm import ragged, shards
from labelflow.llm.words import Words
from tests.llm.samples import make_documents_df, prose
from tests.support import assert_rows


@pytest.mark.parametrize("senders", [100, 3], ids=["direct", "relayed"])
def test_each_shard_receives_global_key_frequencies(spark, monkeypatch, senders):
    def hash_words(texts):
        return ragged.mix64(Words.between_spaces(texts).hashes())

    def get_word_frequencies(docs, lookup_frequency):
        texts = docs["text"].combine_chunks()
        return Words.between_spaces(texts).strings(), lookup_frequency(
            hash_words(texts)
        )

    monkeypatch.setattr(shards, "MAX_SENDERS", senders)
    texts = ["", *map(prose, range(40))]
    sharded_docs = shards.Shards.of(make_documents_df(spark, enumerate(texts)))
    counts = Counter(" ".join(texts).split())
    result = sharded_docs.map_with_frequencies(
        hash_words, get_word_frequencies, "word string, frequency long"
    )
    assert_rows(result, [(word, counts[word]) for word in counts.elements()])
