"""Approximate queries stay within their stated error bounds of the exact answers."""

import pytest

from lendspark.plans import quality
from tests.oracle import data_root, duck

TX = """WITH tx AS (SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM momo_tx)"""
TYPES = "('retrait','dépôt','transfert_envoi','transfert_reçu','paiement_marchand','paiement_facture','épargne')"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_clients_within_five_percent(spark, scale):
    got = {r["mois"]: r for r in quality.approx_active_clients_per_month(spark, data_root(scale)).collect()}
    exact = duck(data_root(scale)).execute(
        TX + " SELECT CAST(date_trunc('month', day) AS DATE), count(DISTINCT client_id), count(*) FROM tx"
             " WHERE day IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for mois, clients, rows in exact:
        assert abs(got[mois]["active_clients"] - clients) <= 0.05 * clients
        assert got[mois]["n_rows"] == rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_amount_quantiles_within_rank_error(spark, scale):
    con = duck(data_root(scale))
    got = quality.approx_amount_quantiles(spark, data_root(scale)).collect()
    assert {r["type_tx"] for r in got} == {t for (t,) in con.execute(
        TX + f" SELECT DISTINCT type_tx FROM tx WHERE type_tx IN {TYPES} AND montant_xof IS NOT NULL").fetchall()}
    for r in got:
        amounts = sorted(a for (a,) in con.execute(
            TX + " SELECT montant_xof FROM tx WHERE type_tx = ? AND montant_xof IS NOT NULL", [r["type_tx"]]).fetchall())
        n = len(amounts)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(a < v for a in amounts)
            hi = sum(a <= v for a in amounts)
            # Some rank of v among the sorted amounts lies within 0.01 n of q n.
            assert v in amounts and lo - 0.01 * n <= q * n <= hi + 0.01 * n
