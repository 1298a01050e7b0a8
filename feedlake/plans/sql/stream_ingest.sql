-- uses: union_sightings
SELECT * FROM union_sightings
