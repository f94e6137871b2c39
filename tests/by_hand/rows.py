"""Helpers for building log rows and expected values."""

from datetime import timedelta

from tests.support import NOON, clock

TODAY = "2024-03-10"


def event(seconds=0, code="100", **overrides):
    """Build an event ``seconds`` after noon on ``TODAY``, defaulting to user ``u`` and ad ``a``."""
    return {
        "imei": "u",
        "ad_id": "a",
        "event": code,
        "server_time": clock(seconds),
    } | overrides


def make_impression(day, imei="u", **overrides):
    """Build an impression at the start of ``day`` (MM-dd) in 2024."""
    return event(imei=imei, server_time=f"2024-{day}") | overrides


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def bigint_types(count):
    return " ".join(["bigint"] * count)


def string_types(count):
    return " ".join(["string"] * count)
