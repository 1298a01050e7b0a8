-- uses: sightings as records, summarised
SELECT row_id, summary FROM summarised
