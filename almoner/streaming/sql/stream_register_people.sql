-- uses: registered_donors
SELECT entity_id, registry_id, registered_by, new_registration, person_id FROM registered_donors
