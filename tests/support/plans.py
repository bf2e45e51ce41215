"""Helpers for inspecting physical plans."""

import io
from contextlib import redirect_stdout


def get_formatted_plan(df):
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
