-- What the per-address job does with each candidate.
SELECT address_id, pos, premise_id,
    CASE
        WHEN NOT (city_match AND zip_match) THEN 'no_match'
        WHEN bool_or(city_match AND zip_match AND s.outcome IN ('ok', 'partial')) OVER (
            PARTITION BY address_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) THEN 'previously_updated'
        ELSE 'checked'
    END AS decision,
    CASE WHEN decision = 'checked' THEN coalesce(s.outcome, 'error') END AS outcome
FROM candidate_expansion LEFT JOIN classify_status s USING (premise_id)
