-- needs: bronze_builds as inputs, rounded_signals
SELECT * EXCLUDE (build) FROM rounded_signals WHERE build = 'all'
