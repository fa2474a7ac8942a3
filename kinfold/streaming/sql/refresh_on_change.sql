-- uses: newest_contacts
SELECT * FROM newest_contacts
