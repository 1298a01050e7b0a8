-- uses: union_sightings, match_details
SELECT * FROM union_sightings
WHERE response_id NOT IN (SELECT response_id FROM detail_fetches EXCEPT SELECT response_id FROM match_details)
