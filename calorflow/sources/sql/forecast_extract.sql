-- uses: _forecast_days
SELECT * FROM extracted
