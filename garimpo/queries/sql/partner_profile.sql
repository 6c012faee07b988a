SELECT * FROM partner_profiles
