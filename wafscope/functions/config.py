"""Expressions over the protection-module and rule exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of rule action modes, as the report prints them.  A mode not
# listed here is shown as its own code.
MODE_LABELS = {
    "block_request": "Блокировка запроса",
    "block_ip": "Блокировка IP-адреса",
    "block_session": "Блокировка сессии",
    "sanitize": "Санитизация",
    "monitoring": "Мониторинг",
    "count": "Отправка в коррелятор",
    "unknown": "Неизвестный режим",
    "n/a": "Игнорируется (нет действий)",
}

# The only flag text that means "on".
ON_TEXT = "True"


def strict_flag(text: Column | str) -> Column:
    """True only for the exact text ``True``; ``true``, `` True`` and the rest are off."""
    text = F.col(text) if isinstance(text, str) else text
    return text.eqNullSafe(F.lit(ON_TEXT))


def normalise_key(text: Column | str) -> Column:
    """Module join key: every ``-`` becomes ``_``, nothing else changes."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(text, "-", "_")


def mode_label(mode: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Display label of an action mode; unknown modes, compared exactly, keep their code."""
    mode = F.col(mode) if isinstance(mode, str) else mode
    labels = MODE_LABELS if labels is None else labels
    if not labels:
        return mode
    lookup = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, mode), mode)
