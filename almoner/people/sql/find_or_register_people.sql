-- uses: registered_donors
SELECT entity_id, email_key, registry_id, new_registration, person_id FROM registered_donors
