SELECT paid_year, case_no, amount, pay_key FROM network_history
UNION ALL
SELECT 2025, case_no, @pesos(amount)::VARCHAR, case_no || ' ' || amount FROM network_proposals WHERE case_no IS NOT NULL
