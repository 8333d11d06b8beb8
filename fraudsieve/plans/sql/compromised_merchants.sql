-- Each merchant's exposed accounts against chance, with the binomial tail summed term by term.
-- uses: merchant_exposure
SELECT merchant_id, accounts, visits, exposed_accounts, exposed_accounts / accounts AS exposed_rate,
       visits * rate AS expected_accounts, if(rate > 0, exposed_accounts / expected_accounts, 0) AS lift,
       p_value, least(p_value * count(*) OVER (), 1) AS adjusted_p_value,
       (adjusted_p_value < 0.05)::INT AS suspected,
       row_number() OVER (ORDER BY round(ln(greatest(p_value, 1e-300)), 6), merchant_id) AS suspicion_rank
FROM (SELECT *, if(exposed_accounts = 0 OR rate = 1, 1,
                   list_sum([exp(lgamma(visits + 1) - lgamma(k + 1) - lgamma(visits - k + 1)
                                 + k * ln(rate) + (visits - k) * ln(1 - rate))
                             FOR k IN range(exposed_accounts, visits + 1)])) AS p_value
      FROM merchant_exposure)
