SELECT action_id,
       CASE WHEN isfinite(expected_revenue) AND isfinite(confidence) AND isfinite(actionability)
                 AND isfinite(full_marks) AND full_marks <> 0
            THEN round_even(round(5000 * least(1, greatest(0, expected_revenue / full_marks))
                                  + 3000 * confidence + 2000 * actionability, 9), 0) / 100
       END AS priority_score
FROM (SELECT *, coalesce(impact_reference, 1000) AS full_marks FROM proposed_actions)
