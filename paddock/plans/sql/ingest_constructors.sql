SELECT constructor_id, constructor_ref, name, nationality FROM constructors
