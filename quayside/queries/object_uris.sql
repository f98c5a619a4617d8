-- The URI of every stored object.
SELECT object_key, 's3a://rawzone/' || object_key AS uri
FROM landing_objects
