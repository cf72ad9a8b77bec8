from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from hearthscope.llm import frames
from hearthscope.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a function that encodes text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def without_broadcasts(monkeypatch: pytest.MonkeyPatch, configure: Callable) -> None:
    """Disable broadcast joins to exercise the join strategies used for a large corpus."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
