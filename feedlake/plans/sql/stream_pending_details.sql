-- uses: pending_details
SELECT * FROM pending_details
