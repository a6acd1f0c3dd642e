import random

import pytest
from tokenizers import Tokenizer

from tests.llm.support import inject_toxic_words, documents, random_text, table
from tickloom.llm.bpe import Vocabulary, resolve_vocabulary_path
from tickloom.llm.secret_features import load_dictionary_words
from tickloom.llm.secret_scan import train_secret_model
from tickloom.llm.seed_findings import generate_seed_findings
from tickloom.llm.toxicity import train_toxicity


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary(resolve_vocabulary_path())


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path())


@pytest.fixture(scope="session")
def toxicity_models(spark):
    rng = random.Random(1)
    texts = [
        (
            inject_toxic_words(rng, random_text(rng))
            if doc_id % 8 == 0
            else random_text(rng)
        )
        for doc_id in range(600)
    ]
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(600)],
    )
    return train_toxicity(documents(spark, texts), labels_df)


@pytest.fixture(scope="session")
def secret_model(spark):
    dictionary = load_dictionary_words(resolve_vocabulary_path())
    return train_secret_model(generate_seed_findings(spark, dictionary), dictionary)
