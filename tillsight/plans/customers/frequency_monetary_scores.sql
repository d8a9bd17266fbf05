-- uses: rfm_values
SELECT customer_id, frequency, monetary,
       greatest(1, ceil(4 * percent_rank() OVER (ORDER BY frequency, customer_id)))::INT AS f_score,
       greatest(1, ceil(4 * percent_rank() OVER (ORDER BY monetary, customer_id)))::INT AS m_score
FROM rfm_values
