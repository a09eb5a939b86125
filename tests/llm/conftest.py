import pytest

from pointfold.llm.jobs import TOKENIZER
from pointfold.llm.vocabulary import Vocabulary
from pointfold.operators.layout import create_local_df


@pytest.fixture
def table(spark):
    def create_df(rows, schema="doc_id bigint, text string"):
        return create_local_df(spark, rows, schema)

    return create_df


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER)
