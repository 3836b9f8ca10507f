import os
from pathlib import Path

import pytest
import tiktoken

from rowtide.llm import bpe, plans
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def nothing(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary():
    return plans.load_multilingual_vocabulary()


@pytest.fixture(scope="session")
def tiktoken_ids(vocabulary):
    encoder = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoder.encode_ordinary(text or "")
