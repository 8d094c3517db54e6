SELECT * FROM geolocation_lookup
