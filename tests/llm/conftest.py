"""Enable pytest assertion rewriting in the shared helpers for readable failure messages."""

import pytest

pytest.register_assert_rewrite("tests.llm.helpers")
