"""Standard spellings: lists, the commonest country, and tables rewritten with them."""

from __future__ import annotations

from accrual.operators.conform import conformed, standard_values
from tests.fixtures import frames


def test_standard_values_and_conformed_tables(spark):
    # misspelt on purpose
    customers = [("c1", "A", "Canada", "wire"), ("c2", "B", "Canada ", " Wire"), ("c3", "C", "canada", "paypal"),
                 ("c4", "D", "canada", None), ("c5", "E", "  ", "WIRE"), ("c5", "E", "  ", "WIRE"),
                 ("c6", "F", None, "\tdebit_card")]
    tables = frames(spark, customers=customers)
    found = standard_values(tables)
    got = {(r.column_name, r.value_field): (r.standard_value, r.n_records)
           for r in found.where("model = 'stg_customers'").collect()}
    assert got == {
        ("country", "Canada"): ("Canada", 1), ("country", "Canada "): ("Canada", 1),
        ("country", "canada"): ("Canada", 2), ("country", "  "): (None, 2),
        ("default_billing_method", "wire"): ("wire", 1), ("default_billing_method", " Wire"): ("wire", 1),
        ("default_billing_method", "paypal"): (None, 1), ("default_billing_method", "WIRE"): ("wire", 2),
        ("default_billing_method", "\tdebit_card"): ("debit_card", 1)}
    rows = sorted(tuple(r) for r in conformed(tables["customers"], "customers", found).collect())
    assert rows == [("c1", "A", "Canada", "wire"), ("c2", "B", "Canada", "wire"), ("c3", "C", "Canada", "paypal"),
                    ("c4", "D", "Canada", None), ("c5", "E", "  ", "wire"), ("c5", "E", "  ", "wire"),
                    ("c6", "F", None, "debit_card")]
