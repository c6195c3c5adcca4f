"""SQL fragments for exact rounding in the queries' SQL tests.

The SQL engine used for the tests computes decimal means and quotients as
doubles; these fragments keep them exact with integer arithmetic.
"""


def half_up_quotient(num: str, den: str, scale: int) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places (integers in)."""
    factor = 10**scale
    return (
        f"(CAST(sign({num}) * sign({den}) * ((2 * abs({num}) * {factor} + abs({den})) // (2 * abs({den})))"
        f" AS DECIMAL(38,0)) * CAST(1.0 / {factor} AS DECIMAL(38,{scale})))"
    )
